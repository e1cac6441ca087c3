"""Business constants of the cooperative's reports.

These values define what the reports count; they are the warehouse's own
codes and wording and must stay exactly as written here.
"""

from __future__ import annotations

# Memo fragments that mark a savings deposit as fresh money (matched as
# substrings, ignoring case but not accents).
FRESH_MONEY_MEMO_PATTERNS = (
    "DEPOSITO EN CUENTA",
    "REMESA KYODAI",
    "22889",
    "12117",
    "Liberacion de Cheque",
)

# Payment methods (code table 21) that can carry fresh money, and the
# report's own label for each.
FRESH_MONEY_PAYMENT_METHODS = (1, 2, 3, 8)
PAYMENT_METHOD_LABELS = {1: "Efectivo", 2: "Cheque", 3: "Bancos", 8: "Nota Abono"}

# Movement types that are inflows (odd) and outflows (even), code table 15.
INFLOW_MOVEMENT_TYPES = (1, 3, 5, 7)
OUTFLOW_MOVEMENT_TYPES = (2, 4, 6, 8)

# Branches left out of fresh money: 9 is the virtual branch, 12 the back office.
EXCLUDED_BRANCHES = (9, 12)
BACK_OFFICE_BRANCH = 12

# Users whose movements are not fresh money by default.
DEFAULT_EXCLUDED_USERS = ("BATCHDF",)
PERIOD_EXCLUDED_USERS = ("BATCHDF", "ATM01")

# Product and service codes.
SAVINGS_PRODUCT = "AHV"
SEVERANCE_SERVICE = 103  # CTS
TERM_DEPOSIT_SERVICE = 102  # DPF
OUTFLOW_PRODUCTS = ("AHV", "CDE", "AHC", "AHP", "AHF", "CDJ", "CDP")

# Exchange-rate type whose daily average converts dollar outflows to soles.
OUTFLOW_RATE_TYPE = 3

# Code tables of the code dictionary.
CODE_TABLE_MOVEMENT_TYPE = 15
CODE_TABLE_PAYMENT_METHOD = 21
CODE_TABLE_RESIGNATION_STATE = 35
CODE_TABLE_MEMBER_STATUS = 40

# Person types and member statuses.
NATURAL_PERSON = 1
MEMBER_INHABIL = 2
MEMBER_RETIRED = 3
MEMBER_EXCLUDED = 7
RESIGNATION_DONE_STATES = (2, 4)  # approved, executed

# Sustainability indicators whose initiative is labelled group 1.
GROUP_ONE_INDICATORS = (
    "HC-1", "HC-6", "HC-7", "HC-8", "HC-10", "HC-11",
    "HC-12", "HC-15", "HC-16", "HC-17", "HC-18",
)

# Key and audit columns that load validation never totals or profiles.
VALIDATION_EXCLUDED_COLUMNS = (
    "DW_FECHAPROCESO",
    "dw_fechaCarga",
    "FechaControl",
    "CODIGOSOCIO",
    "CIP",
    "CODIGOPERSONA",
    "PERIODOSOLICITUD",
    "NUMEROSOLICITUD",
    "PERIODOSOLICITUDCONCESIONAL",
    "NUMEROSOLICITUDCONCESIONAL",
)

# Borrowing accounts of the ledger by prefix: domestic and foreign debt.
DOMESTIC_DEBT_PREFIXES = ("2616", "2626")
FOREIGN_DEBT_PREFIXES = ("2617", "2627")

# Default lending history start and new-member window.
LENDING_SINCE = "2022-01-01"
NEW_MEMBER_MONTHS = 6

# Run-off horizon in days past the report date.
RUNOFF_HORIZON_DAYS = 479
