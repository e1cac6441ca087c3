"""Declared schemas of the warehouse tables the pipelines read and write.

Reading with a declared schema makes a load fail on a type mismatch
instead of silently changing a report's types.  Money is
``decimal(18,2)`` and never passes through ``double``; timestamps carry
no time zone; codes are zero-padded text and are never cast to numbers.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Source tables (one DDL string each, in column order).
SOURCE_DDL: dict[str, str] = {
    "codes": "tblcodtab INT, tblcodarg INT, tbldescri STRING",
    "persons": (
        "codigopersona STRING, cip STRING, nombrecompleto STRING, tipopersona INT, "
        "tipopersonadescri STRING, sexo STRING, edad INT, codigousuario STRING, "
        "estadocivildescri STRING, numerodocumentoid STRING, tipodocumentodescri STRING, "
        "fechaingresocoop TIMESTAMP_NTZ, situacion INT, codigoagencia INT, dw_fechacarga DATE"
    ),
    "members": (
        "codigopersona STRING, codigosocio STRING, fechaingresocoop DATE, situacion INT, "
        "situaciondescri STRING, situacionorigen INT, agenciadescri STRING, dw_fechacarga DATE"
    ),
    "resignations": (
        "codigopersona STRING, fechaaprobacion DATE, codigousuario STRING, estadorenuncia INT"
    ),
    "accounts": (
        "numerocuenta STRING, codigopersona STRING, moneda INT, monedadescri STRING, "
        "productocodigo STRING, tablaservicio INT, saldoimporte1 DECIMAL(18,2), "
        "fechaapertura DATE, dw_fechacarga DATE"
    ),
    "movements": (
        "numerocuenta STRING, importe1 DECIMAL(18,2), periodocaja INT, numerocaja BIGINT, "
        "observacion STRING, formapago INT, tipomovimiento INT, estado INT, "
        "codigousuario STRING, codigoagencia INT, fechausuario TIMESTAMP_NTZ, "
        "fechamovimiento TIMESTAMP_NTZ, dw_fechacarga DATE"
    ),
    "transfers": (
        "idsolicitud BIGINT, codigosocio STRING, numerocuenta STRING, nombres STRING, "
        "agencia2 STRING, descestado STRING, personeria STRING, moneda INT, "
        "importesolicitud DECIMAL(18,2), fechasolicitudtruncada DATE, horaliquida TIMESTAMP_NTZ"
    ),
    "fresh_deposits": (
        "codcippersona STRING, numerocuenta STRING, fechaapertura DATE, "
        "montoapertura DECIMAL(18,2), df DECIMAL(18,2), dnf DECIMAL(18,2), "
        "df_cons DECIMAL(18,2), dnf_cons DECIMAL(18,2), fecha_proceso TIMESTAMP_NTZ"
    ),
    "fresh_deposits_consolidated": (
        "codcippersona STRING, numerocuenta STRING, fechaapertura DATE, df DECIMAL(18,2), "
        "dnf DECIMAL(18,2), df_cons DECIMAL(18,2), dnf_cons DECIMAL(18,2), "
        "diferencia DECIMAL(18,2)"
    ),
    "loans": (
        "codigosolicitud STRING, dw_codigosocio STRING, dw_producto STRING, "
        "dw_monedadescri STRING, montodesembolso DECIMAL(18,2), fechadesembolso DATE, "
        "tasaadicional DECIMAL(9,4), dw_fechacarga DATE"
    ),
    "loan_schedule": (
        "codigosolicitud STRING, n INT, estado INT, fecini DATE, amortizacion DECIMAL(18,2), "
        "origen STRING, codigosocio STRING, nrocuotasatrasadas INT, saldo_sbs DECIMAL(18,2), "
        "totalcapitalvencido_sbs DECIMAL(18,2), gerencia STRING, jefatura STRING, "
        "funcionario STRING, nombresocio STRING, producto STRING, compracartera STRING"
    ),
    "instalment_payments": (
        "periodosolicitud INT, numerosolicitud BIGINT, numerocuota INT, "
        "fechacancelacion DATE, importepagado DECIMAL(18,2)"
    ),
}

# Reference tables that the extracts do not carry but some reports read.
REFERENCE_DDL: dict[str, str] = {
    # Daily exchange rates, soles per dollar, one row per date and rate type.
    "exchange_rates": (
        "fecha DATE, codigotipocambio INT, compra DECIMAL(15,3), venta DECIMAL(15,3), "
        "promedio DECIMAL(15,3)"
    ),
}

# Tables the pipelines publish.
AUDIT_LOG_DDL = (
    "id BIGINT NOT NULL, codcippersona STRING, fechaapertura DATE, "
    "montoapertura DECIMAL(38,2), df DECIMAL(38,2), df_actualizado DECIMAL(38,2), "
    "dnf DECIMAL(38,2), dnf_actualizado DECIMAL(38,2), df_cons DECIMAL(38,2), "
    "df_cons_actualizado DECIMAL(38,2), dnf_cons DECIMAL(38,2), "
    "dnf_cons_actualizado DECIMAL(38,2), fecha_proceso TIMESTAMP_NTZ NOT NULL, "
    "fecha_actualizacion TIMESTAMP_NTZ NOT NULL"
)

CONTROL_TOTALS_DDL = (
    "TableName STRING NOT NULL, Fecha DATE, ColumnsName STRING, Valor DECIMAL(38,2), "
    "Corrida DATE"
)

SUPPORT_TABLE_DDL = (
    "item INT, area INT, tipo INT, descripcion STRING, key STRING, ident STRING, "
    "estado BIGINT, comentario STRING, syst900 STRING"
)

INDICATORS_DDL = (
    "idindicador STRING, iniciativa STRING, descripcion STRING, indicador STRING, "
    "unidad_requerida STRING, responsable STRING, tipoindicador STRING, "
    "periodicidad STRING, prioridad STRING, n INT, Grupo STRING"
)


def source_schema(name: str) -> StructType:
    """The declared :class:`StructType` of a source table."""
    return StructType.fromDDL(SOURCE_DDL[name])


def ddl_schema(ddl: str) -> StructType:
    """Parse a DDL column list into a :class:`StructType`."""
    return StructType.fromDDL(ddl)
