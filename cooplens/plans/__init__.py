"""The report and validation pipelines, one module per report family."""
