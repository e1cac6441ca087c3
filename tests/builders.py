"""Small hand-built tables for edge-case tests (made-up rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cooplens.schemas import source_schema

D = Decimal


def movement(numerocaja, fechausuario, numerocuenta="000000000001", importe1=D("100.00"),
             periodocaja=202401, observacion="DEPOSITO EN CUENTA", formapago=1,
             tipomovimiento=1, estado=1, codigousuario="U0001", codigoagencia=1,
             fechamovimiento=None, dw_fechacarga=None):
    fechamovimiento = fechamovimiento or dt.datetime.combine(fechausuario.date(), dt.time())
    dw_fechacarga = dw_fechacarga or fechausuario.date() + dt.timedelta(days=1)
    return (numerocuenta, importe1, periodocaja, numerocaja, observacion, formapago,
            tipomovimiento, estado, codigousuario, codigoagencia, fechausuario,
            fechamovimiento, dw_fechacarga)


def account(numerocuenta="000000000001", codigopersona="0000001", moneda=1, monedadescri="Soles",
            productocodigo="AHV", tablaservicio=101, saldo=D("10.00"),
            fechaapertura=dt.date(2020, 1, 1), dw_fechacarga=dt.date(2024, 1, 30)):
    return (numerocuenta, codigopersona, moneda, monedadescri, productocodigo, tablaservicio,
            saldo, fechaapertura, dw_fechacarga)


def person(codigopersona="0000001", cip="0000002", nombre="ANA PEREZ", tipopersona=1,
           situacion=1, dw_fechacarga=dt.date(2024, 1, 30), fechaingreso=dt.datetime(2020, 1, 1),
           sexo=None, edad=None, estadocivil=None, codigoagencia=1):
    return (codigopersona, cip, nombre, tipopersona, "NATURAL", sexo, edad, "U0001", estadocivil,
            "12345678", "DNI", fechaingreso, situacion, codigoagencia, dw_fechacarga)


CODES = [(15, 1, "DEPOSITO"), (15, 2, "RETIRO"), (21, 1, "Efectivo"), (21, 2, "Cheque"),
         (21, 3, "Bancos"), (21, 8, "Nota Abono"), (35, 2, "APROBADA"), (35, 4, "EJECUTADA")]


def frame(spark, table, rows):
    return spark.createDataFrame(rows, source_schema(table))
