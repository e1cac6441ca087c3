"""cooplens: Spark pipelines for a savings-and-credit cooperative's warehouse.

The library turns weekly warehouse snapshots (persons, members, accounts,
loans) and event tables (teller movements, bank transfers, instalment
payments) into the reports a cooperative runs every day: fresh-money
deposits, risk outflows, lending KPIs, loan run-off, membership flows,
audited restatements and load validation.

Every pipeline is a pure function from DataFrames and parameters to a
DataFrame; writing is a separate step (see ``cooplens.sources.sinks``).
``cooplens.jobs`` wires each pipeline to a folder of Parquet tables.
"""

__version__ = "0.1.0"
