"""Scheduled jobs: each pipeline run against a folder of warehouse tables.

Every job has the signature ``job(spark, tables_dir, **params)`` and
returns the report as a lazy DataFrame.  Parameters not given default to
the warehouse's current state: the report date is the latest account
snapshot (the business date of the last weekly load).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooplens.functions.rules import LENDING_SINCE
from cooplens.operators.relational import as_date, latest_snapshot
from cooplens.plans import dashboard as board
from cooplens.plans import drift
from cooplens.plans import fresh_money as fm
from cooplens.plans import ingest as ing
from cooplens.plans import ledger as led
from cooplens.plans import keys
from cooplens.plans import lending as lend
from cooplens.plans import members as mem
from cooplens.plans import outflows as out
from cooplens.plans import positions as pos
from cooplens.plans import quality as qa
from cooplens.plans import restatement as rst
from cooplens.plans import retention as ret
from cooplens.plans import runoff as ro
from cooplens.plans import split_deposits as split
from cooplens.schemas import CONTROL_TOTALS_DDL, INDICATORS_DDL, source_schema
from cooplens.session import ensure_checkpoint_dir, scratch_path
from cooplens.sources.sinks import (
    VersionedTable,
    append_by_name,
    append_changed,
    append_new_keys,
    append_once,
    conform,
    max_value,
)
from cooplens.sources.tables import read_table


def report_date(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> dt.date:
    """The given report date, or the latest account snapshot date."""
    if as_of is not None:
        return as_date(as_of)
    latest = latest_snapshot(read_table(spark, tables_dir, "accounts"))
    if latest is None:
        raise ValueError(f"no account snapshot in {tables_dir}; pass the report date")
    return latest


def _fresh_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    """Movements, accounts, persons and the code dictionary of a folder."""
    return tuple(read_table(spark, tables_dir, t) for t in ("movements", "accounts", "persons", "codes"))


# --- fresh money -----------------------------------------------------------

def fresh_money_report(spark, tables_dir, as_of=None, excluded_users=fm.DEFAULT_EXCLUDED_USERS,
                       support=None):
    """Weekly fresh money: savings, severance and term-deposit inflows of the seven
    days ending at ``as_of`` (default: the latest snapshot).

    With the ``support`` table, its keys for fresh money are the excluded users."""
    as_of = report_date(spark, tables_dir, as_of)
    if support is not None:
        excluded_users = led.support_keys(support)
    return fm.fresh_money_report(*_fresh_inputs(spark, tables_dir), as_of, excluded_users)


def fresh_money_for_period(spark, tables_dir, snap=None, period=None, start=None, end=None,
                           excluded_users=fm.PERIOD_EXCLUDED_USERS):
    """Defaults: the current cash period, from its first day to the snapshot date."""
    snap = report_date(spark, tables_dir, snap)
    end = as_date(end) if end else snap
    start = as_date(start) if start else end.replace(day=1)
    period = period if period is not None else fm.period_of(snap)
    return fm.fresh_money_for_period(*_fresh_inputs(spark, tables_dir), snap, period, start, end,
                                     excluded_users)


def fresh_money_rolling(spark, tables_dir, as_of=None):
    """Eight-day savings fresh-money extract ending at ``as_of``, limited to the
    cash period of its first day; repeated movements stay."""
    as_of = report_date(spark, tables_dir, as_of)
    return fm.fresh_money_rolling(*_fresh_inputs(spark, tables_dir), as_of)


def opening_balances(spark, tables_dir, as_of=None):
    """Balance a week before ``as_of`` of each account in the rolling extract."""
    as_of = report_date(spark, tables_dir, as_of)
    fresh = fm.fresh_money_rolling(*_fresh_inputs(spark, tables_dir), as_of)
    return fm.opening_balances(read_table(spark, tables_dir, "accounts"), fresh, as_of)


def inflow_by_account(spark, tables_dir, as_of=None):
    """Rolling fresh-money inflow per member and account."""
    return fm.inflow_by_account(fresh_money_rolling(spark, tables_dir, as_of))


def fresh_money_grain_audit(spark, tables_dir, as_of=None):
    """Rows against distinct tills, accounts, members and account-time pairs
    of the rolling extract."""
    return fm.grain_audit(fresh_money_rolling(spark, tables_dir, as_of))


def repeated_fresh_accounts(spark, tables_dir, as_of=None):
    """Accounts with more than one row in the rolling extract."""
    return fm.repeated_accounts(fresh_money_rolling(spark, tables_dir, as_of))


def fresh_money_by_branch(spark, tables_dir, as_of=None, excluded_users=fm.DEFAULT_EXCLUDED_USERS):
    """Weekly fresh money per branch, currency and product."""
    as_of = report_date(spark, tables_dir, as_of)
    report = fm.fresh_money_report(*_fresh_inputs(spark, tables_dir), as_of, excluded_users,
                                   with_branch=True)
    return fm.fresh_money_by_branch(report)


def member_statement(spark, tables_dir, person=None, start=None, end=None):
    """Defaults: the first person code of the latest snapshot, from the first
    day of that snapshot's year to the snapshot date."""
    accounts = read_table(spark, tables_dir, "accounts")
    end = report_date(spark, tables_dir, end)
    start = as_date(start) if start else end.replace(month=1, day=1)
    if person is None:
        person = (accounts.where(F.col("dw_fechacarga") == F.lit(end))
                  .agg(F.min("codigopersona")).first()[0])
    return fm.member_statement(*_fresh_inputs(spark, tables_dir), person, start, end)


# --- risk outflows ---------------------------------------------------------

def risk_outflows(spark, tables_dir, snap=None):
    """Teller cash and cheque withdrawals of individuals plus their settled bank
    transfers, as one deduplicated list (snapshot ``snap``, default the latest)."""
    snap = report_date(spark, tables_dir, snap)
    t = {n: read_table(spark, tables_dir, n) for n in ("movements", "accounts", "persons", "transfers")}
    return out.risk_outflows(t["movements"], t["accounts"], t["persons"], t["transfers"], snap)


def outflows_in_soles(spark, tables_dir, rates=None, snap=None):
    """Risk outflows converted to soles; ``rates`` defaults to the folder's
    ``exchange_rates`` table."""
    if rates is None:
        rates = read_table(spark, tables_dir, "exchange_rates")
    return out.outflows_in_soles(risk_outflows(spark, tables_dir, snap), rates)


def first_outflow_branch(spark, tables_dir, day=None):
    """Default day: the latest snapshot date; the snapshot is the latest one on
    or before the day."""
    accounts = read_table(spark, tables_dir, "accounts")
    day = report_date(spark, tables_dir, day)
    snap = latest_snapshot(accounts, day)
    return out.first_outflow_branch(read_table(spark, tables_dir, "movements"), accounts,
                                    read_table(spark, tables_dir, "persons"), day, snap)


def outflow_totals_by_branch(spark, tables_dir, snap=None):
    """Daily teller outflow totals of individuals per branch and currency."""
    snap = report_date(spark, tables_dir, snap)
    return out.outflow_totals_by_branch(read_table(spark, tables_dir, "movements"),
                                        read_table(spark, tables_dir, "accounts"),
                                        read_table(spark, tables_dir, "persons"), snap)


# --- lending ---------------------------------------------------------------

def daily_disbursements(spark, tables_dir, as_of=None, since=LENDING_SINCE):
    """Disbursed amount, count and rate-weighted amount per day and currency."""
    as_of = report_date(spark, tables_dir, as_of)
    return lend.daily_disbursements(read_table(spark, tables_dir, "loans"), as_of, since)


def mtd_average_ticket(spark, tables_dir, as_of=None, since=LENDING_SINCE):
    """Month-to-date average loan ticket per currency and day."""
    return lend.mtd_average_ticket(daily_disbursements(spark, tables_dir, as_of, since))


def mtd_weighted_rate(spark, tables_dir, as_of=None, since=LENDING_SINCE):
    """Month-to-date amount-weighted extra rate per currency and day."""
    return lend.mtd_weighted_rate(daily_disbursements(spark, tables_dir, as_of, since))


def new_member_loan_flags(spark, tables_dir, as_of=None, months=lend.NEW_MEMBER_MONTHS):
    """Loans of the snapshot flagged when disbursed within ``months`` of joining."""
    as_of = report_date(spark, tables_dir, as_of)
    return lend.flag_new_member_loans(read_table(spark, tables_dir, "loans"),
                                      read_table(spark, tables_dir, "members"), as_of, months)


def new_member_share(spark, tables_dir, as_of=None, since=LENDING_SINCE):
    """Share of each day's disbursed amount that went to new members."""
    as_of = report_date(spark, tables_dir, as_of)
    return lend.new_member_share(new_member_loan_flags(spark, tables_dir, as_of), as_of, since)


def management_kpis(spark, tables_dir, as_of=None, since=LENDING_SINCE):
    """The management dashboard's long table of daily lending metrics."""
    as_of = report_date(spark, tables_dir, as_of)
    return lend.management_kpis(read_table(spark, tables_dir, "loans"),
                                read_table(spark, tables_dir, "members"), as_of, since)


def disbursements_by_product(spark, tables_dir, as_of=None):
    """Monthly disbursed amount, count and borrowers per product and currency."""
    as_of = report_date(spark, tables_dir, as_of)
    return lend.disbursements_by_product(read_table(spark, tables_dir, "loans"), as_of)


# --- loan run-off ----------------------------------------------------------

def instalment_settlement(spark, tables_dir):
    """Settlement or partial-payment date of every scheduled instalment."""
    return ro.instalment_settlement(read_table(spark, tables_dir, "loan_schedule"),
                                    read_table(spark, tables_dir, "instalment_payments"))


def payment_loan_codes(spark, tables_dir):
    """Instalment payments with their loan code and whether it was scheduled."""
    return ro.payment_loan_codes(read_table(spark, tables_dir, "instalment_payments"),
                                 read_table(spark, tables_dir, "loan_schedule"))


def runoff_summary(spark, tables_dir):
    """Balance and overdue principal by division, unit, officer, member, loan,
    product and portfolio-purchase flag."""
    return ro.runoff_summary(read_table(spark, tables_dir, "loan_schedule"))


def amortisation_matrix(spark, tables_dir, as_of=None, horizon_days=ro.RUNOFF_HORIZON_DAYS):
    """Principal due per loan, one ``yyyy-MM`` column per month of the horizon."""
    as_of = report_date(spark, tables_dir, as_of)
    return ro.amortisation_matrix(read_table(spark, tables_dir, "loan_schedule"), as_of,
                                  horizon_days)


def overdue_loans(spark, tables_dir, as_of=None):
    """Loans with overdue unpaid instalments at ``as_of``."""
    as_of = report_date(spark, tables_dir, as_of)
    return ro.overdue_loans(read_table(spark, tables_dir, "loan_schedule"), as_of)


def payment_delay_profile(spark, tables_dir):
    """Days from due date to settlement, per product and month due."""
    return ro.payment_delay_profile(read_table(spark, tables_dir, "loan_schedule"),
                                    read_table(spark, tables_dir, "instalment_payments"))


def loan_due_months(spark, tables_dir):
    """Each loan's due months as one ordered list, and its instalment count."""
    return ro.loan_due_months(read_table(spark, tables_dir, "loan_schedule"))


# --- membership ------------------------------------------------------------

def _members_inputs(spark, tables_dir):
    """Persons, members and resignations of a folder."""
    return tuple(read_table(spark, tables_dir, t) for t in ("persons", "members", "resignations"))


def member_lifecycle(spark, tables_dir, as_of=None, since=LENDING_SINCE):
    """Members who joined or left since ``since``, for the branch membership report."""
    as_of = report_date(spark, tables_dir, as_of)
    return mem.member_lifecycle(*_members_inputs(spark, tables_dir), as_of, since)


def member_lifecycle_basic(spark, tables_dir, as_of=None, since=LENDING_SINCE):
    """The earlier 16-column form of the membership report."""
    as_of = report_date(spark, tables_dir, as_of)
    return mem.member_lifecycle(*_members_inputs(spark, tables_dir), as_of, since, basic=True)


def resignation_status(spark, tables_dir, as_of=None):
    """Members with the described status of each resignation request."""
    as_of = report_date(spark, tables_dir, as_of)
    return mem.resignation_status(*_members_inputs(spark, tables_dir),
                                  read_table(spark, tables_dir, "codes"), as_of)


def monthly_member_flows(spark, tables_dir, as_of=None, since=LENDING_SINCE):
    """Members joining and leaving per month and branch."""
    as_of = report_date(spark, tables_dir, as_of)
    return mem.monthly_member_flows(read_table(spark, tables_dir, "members"),
                                    read_table(spark, tables_dir, "resignations"), as_of, since)


def member_status_history(spark, tables_dir):
    """Each member's status as validity intervals over the weekly snapshots."""
    return mem.member_status_history(read_table(spark, tables_dir, "members"))


# --- load validation -------------------------------------------------------

TOTALS_TABLES = {"movements": "dw_fechacarga", "accounts": "dw_fechacarga",
                 "loans": "dw_fechacarga", "transfers": "fechasolicitudtruncada",
                 "instalment_payments": "fechacancelacion"}
PROFILE_TABLES = {**TOTALS_TABLES, "loan_schedule": "fecini"}


def control_totals(spark, tables_dir, tables=None):
    """Control totals per table and load date as a long table."""
    tables = tables or TOTALS_TABLES
    return qa.control_totals({n: (read_table(spark, tables_dir, n), d) for n, d in tables.items()})


def control_totals_wide(spark, tables_dir, table="movements", history_path=None):
    """One table's control totals, one row per date and one column per measure.

    With ``history_path`` they are the latest ones that
    :func:`record_control_totals` has stored there."""
    df = read_table(spark, tables_dir, table)
    if history_path:
        return qa.control_totals_wide(spark.read.parquet(history_path), table, qa.wide_measures(df))
    totals = qa.control_totals_of(df, table, TOTALS_TABLES[table])
    return qa.control_totals_wide(totals, table, qa.wide_measures(df))


def profile_table(spark, tables_dir, table="movements", date_col="dw_fechacarga"):
    """Column profile of one table per value of its date column."""
    return qa.profile_table(read_table(spark, tables_dir, table), date_col)


def profile_tables(spark, tables_dir, tables=None):
    """Column profiles of several tables, each with its own date column."""
    tables = tables or PROFILE_TABLES
    return qa.profile_tables({n: (read_table(spark, tables_dir, n), d) for n, d in tables.items()})


def load_completeness(spark, tables_dir, as_of=None, date_col="dw_fechacarga",
                      first="2024-01-01"):
    """Rows loaded at each month end and each day of the current month."""
    as_of = report_date(spark, tables_dir, as_of)
    return qa.load_completeness(read_table(spark, tables_dir, "movements"), date_col, as_of, first)


def repeated_rows_audit(spark, tables_dir):
    """Rows, distinct rows and exact repeats of each delivered table."""
    names = ("persons", "members", "resignations", "accounts", "movements", "transfers", "loans",
             "instalment_payments")
    return qa.repeated_rows_audit({n: read_table(spark, tables_dir, n) for n in names})


def orphan_movements(spark, tables_dir):
    """Movements whose account is in no account snapshot, per load date."""
    return qa.orphan_movements(read_table(spark, tables_dir, "movements"),
                               read_table(spark, tables_dir, "accounts"))


def late_load_report(spark, tables_dir, max_lag=1):
    """Movements loaded more than ``max_lag`` days after their accounting date."""
    return qa.late_load_report(read_table(spark, tables_dir, "movements"), max_lag)


def snapshot_gaps(spark, tables_dir):
    """Entities present in one weekly snapshot and missing from the next."""
    keys = {"persons": "codigopersona", "accounts": "numerocuenta", "members": "codigopersona",
            "loans": "codigosolicitud"}
    return qa.snapshot_gaps({n: (read_table(spark, tables_dir, n), k) for n, k in keys.items()})


def account_snapshot_changes(spark, tables_dir):
    """Accounts opened, vanished or changed between consecutive snapshots."""
    return qa.account_snapshot_changes(read_table(spark, tables_dir, "accounts"))


def balance_totals_by_product(spark, tables_dir):
    """Deposit balances per snapshot, product and currency."""
    return qa.balance_totals_by_product(read_table(spark, tables_dir, "accounts"))


def approx_daily_active_accounts(spark, tables_dir):
    """Estimated distinct active accounts per day and branch (HLL sketch)."""
    return qa.approx_daily_active_accounts(read_table(spark, tables_dir, "movements"))


def approx_amount_quantiles(spark, tables_dir):
    """Approximate median and 95th percentile of amounts per branch and type."""
    return qa.approx_amount_quantiles(read_table(spark, tables_dir, "movements"))


def top_accounts_by_volume(spark, tables_dir, top=20):
    """The twenty accounts with most movements each month."""
    return qa.top_accounts_by_volume(read_table(spark, tables_dir, "movements"), top)


# --- restatement -----------------------------------------------------------

def default_run_time(spark, tables_dir):
    """Processing time of a run: 06:00 the morning after the latest snapshot."""
    day = report_date(spark, tables_dir)
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(6, 0))


def restatement_log(spark, tables_dir, now=None, last_id=0):
    """Audit rows for term deposits whose consolidated figures differ."""
    now = now or default_run_time(spark, tables_dir)
    return rst.restatement_log(read_table(spark, tables_dir, "fresh_deposits"),
                               read_table(spark, tables_dir, "fresh_deposits_consolidated"),
                               now, last_id)


def apply_restatement(spark, tables_dir, now=None):
    """The current term-deposit table with the consolidated figures applied."""
    now = now or default_run_time(spark, tables_dir)
    return rst.apply_restatement(read_table(spark, tables_dir, "fresh_deposits"),
                                 read_table(spark, tables_dir, "fresh_deposits_consolidated"), now)


def restate_fresh_money(spark, current: VersionedTable, consolidated: DataFrame, log_path: str,
                        now: dt.datetime) -> dict:
    """The full restatement run: log the changed deposits, then publish the
    updated table as a new version.  Both steps read the same old version;
    a retry with the same ``now`` logs nothing twice."""
    old = current.read()
    last_id = max_value(spark, log_path, "id", 0)
    log = rst.restatement_log(old, consolidated, now, last_id)
    logged = append_once(log, log_path, "fecha_actualizacion", now)
    version = current.write(rst.apply_restatement(old, consolidated, now))
    return {"logged": logged, "version": version,
            "repeated_keys": rst.repeated_consolidated_keys(consolidated)}


# --- ledger and reference data --------------------------------------------

def load_sample(spark, tables_dir, load_date=None, n=20):
    """Distinct load and accounting dates of an ordered sample of one load."""
    load_date = report_date(spark, tables_dir, load_date)
    return led.load_sample(read_table(spark, tables_dir, "movements"), load_date, n)


def reload_code_dictionary(spark, tables_dir):
    """Support-table rows from the code dictionary, numbered without gaps."""
    return led.reload_code_dictionary(read_table(spark, tables_dir, "codes"))


def ingest_support_workbooks(spark, workbooks_dir, sheet=None):
    """The support table from every ``.xlsx`` workbook under ``workbooks_dir``
    (first sheet unless ``sheet`` names one)."""
    from cooplens.sources.workbooks import read_workbooks

    sheets = read_workbooks(spark, workbooks_dir, led.SUPPORT_COLUMNS, sheet)
    return led.load_support_rows(sheets)


def movement_sequence_numbers(spark, tables_dir, start=0):
    """Gap-free ids over the whole movement fact in load order."""
    return led.movement_sequence_numbers(read_table(spark, tables_dir, "movements"), start)


def decoded_movements(spark, tables_dir, start=None, end=None):
    """Default range: the week ending at the latest snapshot."""
    end = report_date(spark, tables_dir, end)
    start = as_date(start) if start else end - dt.timedelta(days=6)
    return led.decoded_movements(read_table(spark, tables_dir, "movements"),
                                 read_table(spark, tables_dir, "codes"), start, end)


def orphan_account_owners(spark, tables_dir):
    """Transfer accounts without a member code, with all their owners."""
    working = read_table(spark, tables_dir, "transfers").select("numerocuenta", "codigosocio")
    return led.orphan_account_owners(working, read_table(spark, tables_dir, "accounts"),
                                     read_table(spark, tables_dir, "persons"))


# --- reviews ---------------------------------------------------------------

def balance_reconciliation(spark, tables_dir):
    """Weekly balance changes of every account against its movements."""
    return pos.balance_reconciliation(read_table(spark, tables_dir, "accounts"),
                                      read_table(spark, tables_dir, "movements"))


def fresh_money_retention(spark, tables_dir, as_of=None):
    """How long the deposits of savings accounts stay until withdrawn."""
    return ret.fresh_money_retention(read_table(spark, tables_dir, "movements"), read_table(spark, tables_dir, "accounts"),
                                     report_date(spark, tables_dir, as_of))


def transfers_funded_by_deposits(spark, tables_dir, days=3):
    """Settled transfers with the deposits their account received just before."""
    return pos.transfers_funded_by_deposits(read_table(spark, tables_dir, "transfers"),
                                            read_table(spark, tables_dir, "movements"), days)


def account_balance_as_known(spark, tables_dir):
    """Balances on which transfers were decided, with and without late loads."""
    return pos.account_balance_as_known(*(read_table(spark, tables_dir, t) for t in ("transfers", "accounts", "movements")))


def split_deposit_patterns(spark, tables_dir, limit=10_000, days=7):
    """Cash deposits that stay below the reporting limit alone but reach it together."""
    ensure_checkpoint_dir(spark)
    return split.split_deposit_patterns(read_table(spark, tables_dir, "movements"), limit, days)


def member_position(spark, tables_dir, as_of=None):
    """Deposits, activity, loans and arrears of every member."""
    tables = (read_table(spark, tables_dir, t) for t in ("members", "accounts", "movements", "loan_schedule"))
    return pos.member_position(*tables, report_date(spark, tables_dir, as_of))


def loan_vintage_arrears(spark, tables_dir, as_of=None, days=30):
    """Arrears of each disbursement month's loans at every later month end."""
    tables = (read_table(spark, tables_dir, t) for t in ("loans", "loan_schedule", "instalment_payments"))
    return ro.loan_vintage_arrears(*tables, report_date(spark, tables_dir, as_of), days)


def post_instalment_payments(spark, tables_dir, as_of=None, target=None):
    """Post the received payments to the run-off schedule and return its new version.

    ``target`` is the published schedule, by default a new table; its first
    version is the delivered schedule."""
    ensure_checkpoint_dir(spark)
    table = VersionedTable(spark, target or scratch_path(spark, f"loan_schedule_{uuid.uuid4().hex[:8]}"))
    if table.current() is None:
        table.write(read_table(spark, tables_dir, "loan_schedule"))
    payments = read_table(spark, tables_dir, "instalment_payments")
    table.write(ro.post_instalment_payments(table.read(), payments, report_date(spark, tables_dir, as_of)))
    return table.read()


# --- ingest ----------------------------------------------------------------

def ingest_movements(spark, tables_dir, fact_path=None, quarantine_path=None):
    """Load the delivered movements into a fact folder (by default a fresh
    folder under the session's shared checkpoint folder) and return the
    loaded rows as read back from it."""
    ensure_checkpoint_dir(spark)
    fact_path = fact_path or scratch_path(spark, f"movement_fact_{uuid.uuid4().hex[:8]}")
    quarantine_path = quarantine_path or fact_path + "_quarantine"
    raw = ing.read_movement_files(spark, f"{tables_dir.rstrip('/')}/movements.parquet")
    fact = ing.movement_fact(spark, fact_path)
    ing.ingest_movements(raw, fact, ing.quarantine_table(spark, quarantine_path))
    return fact.read()


def movement_quarantine(spark, tables_dir):
    """Movement rows that break a validation rule, with the first rule broken."""
    return ing.movement_quarantine(read_table(spark, tables_dir, "movements"))


def load_account_snapshots(spark, tables_dir, path=None):
    """Load the account snapshots partitioned by load date and return them."""
    ensure_checkpoint_dir(spark)
    path = path or scratch_path(spark, f"account_snapshots_{uuid.uuid4().hex[:8]}")
    accounts = read_table(spark, tables_dir, "accounts")
    ing.load_account_snapshots(accounts, path)
    return spark.read.parquet(path).select(*accounts.columns)


# --- publishing runs -------------------------------------------------------
#
# The jobs above return lazy reports.  A scheduled run publishes them with
# one of these functions, each a single write that leaves the previous
# state readable if the run stops midway.

def publish_report(spark, tables_dir, target, job=fresh_money_report, **params) -> int:
    """Replace the published table at ``target`` with ``job``'s result.

    The result becomes the table's next committed version; readers keep
    seeing the previous version until the commit.  Returns the version.
    """
    return VersionedTable(spark, target).write(job(spark, tables_dir, **params))


def record_control_totals(spark, tables_dir, history_path, tables=None, run=None) -> None:
    """Append new and changed control totals to the history, stamped with the run.

    ``run`` is a date, by default the latest account snapshot's.  A rerun over
    unchanged tables appends nothing.
    """
    run = report_date(spark, tables_dir, run)
    totals = control_totals(spark, tables_dir, tables).withColumn("Corrida", F.lit(run))
    append_changed(conform(totals, CONTROL_TOTALS_DDL), history_path,
                   ["TableName", "Fecha", "ColumnsName"], "Valor", "Corrida")


def candidate_keys(spark, tables_dir, tables=("movements", "accounts", "persons", "members", "loans"),
                   largest=3):
    """The minimal sets of at most ``largest`` columns that identify a row of each table."""
    ensure_checkpoint_dir(spark)
    found = [(table, ", ".join(key), len(key)) for table in tables
             for key in keys.candidate_keys(read_table(spark, tables_dir, table), largest)]
    return spark.createDataFrame(found, "TableName string, Clave string, Columnas int")


#: Money and rate columns whose distributions are watched.
DRIFT_COLUMNS = {"movements": ["importe1"], "accounts": ["saldoimporte1"],
                 "loans": ["montodesembolso", "tasaadicional"]}


def profile_drift(spark, tables_dir, history_path=None):
    """How far each load's amounts and rates differ from those of the load before.

    Loads that the history at ``history_path`` has no summary of are added to it."""
    history_path = history_path or scratch_path(spark, f"load_profiles_{uuid.uuid4().hex[:8]}")
    drift.record_summaries(spark, {
        table: (read_table(spark, tables_dir, table), columns)
        for table, columns in DRIFT_COLUMNS.items()}, history_path)
    return drift.drift(spark.read.parquet(history_path))


def recorded_control_totals(spark, tables_dir, history_path=None):
    """Record the movement totals of every load, each load date being a run, and
    return the stored history wide.  Totals already recorded are left alone."""
    ensure_checkpoint_dir(spark)
    history_path = history_path or scratch_path(spark, f"control_totals_{uuid.uuid4().hex[:8]}")
    movements = read_table(spark, tables_dir, "movements")
    totals = qa.totals_by_load(movements, "movements", "fechamovimiento", "dw_fechacarga")
    append_new_keys(conform(totals, CONTROL_TOTALS_DDL), history_path,
                    ["TableName", "Fecha", "ColumnsName", "Corrida"])
    return qa.recorded_totals_wide(spark.read.parquet(history_path), "movements",
                                    qa.wide_measures(movements))


def update_dashboard(spark, tables_dir, target, history_path, since=LENDING_SINCE) -> None:
    """Bring the published dashboard up to the latest loan snapshot.

    All snapshots since the last update are taken in, in their order.  Published
    figures that one of them revises are appended to the history first, and then
    the changed and new figures replace the published ones.  A rerun adds nothing.
    """
    loans, members = (read_table(spark, tables_dir, t) for t in ("loans", "members"))
    table = VersionedTable(spark, target)
    published = table.read() if table.current() else None
    done = None if published is None else published.agg(F.max("FechaActualizacion")).first()[0]
    if done is not None:
        loans, members = (t.where(F.col("dw_fechacarga") >= F.lit(done)) for t in (loans, members))
    changes = board.dashboard_changes(board.dashboards(loans, members, since))
    if done is not None:
        changes = changes.where(F.col("FechaActualizacion") > F.lit(done))
    ensure_checkpoint_dir(spark)
    changes = changes.checkpoint()
    append_new_keys(changes.where("Revision").drop("Revision"), history_path, ["FechaActualizacion", *board.KEYS])
    if not changes.isEmpty():
        table.write(board.updated_dashboard(published, changes))


def management_kpi_revisions(spark, tables_dir, target=None, history_path=None):
    """Update the dashboard with every snapshot and return the stored revisions."""
    run = uuid.uuid4().hex[:8]
    history_path = history_path or scratch_path(spark, f"dashboard_revisions_{run}")
    update_dashboard(spark, tables_dir, target or scratch_path(spark, f"dashboard_{run}"), history_path)
    return spark.read.parquet(history_path)


def load_indicators(staged, indicator_path) -> None:
    """Classify staged sustainability indicators and append them to the
    indicator table by column name with its declared types."""
    append_by_name(led.classify_indicators(staged), indicator_path, INDICATORS_DDL)


def purge_readings(readings: VersionedTable, description: str, year: int) -> int:
    """Delete one description's readings of one year from a readings table,
    writing the remaining rows as the table's next version."""
    return readings.write(led.purge_indicator_readings(readings.read(), description, year))
