"""loanbook: a consumer-loan portfolio pipeline on Spark.

Raw lender feeds are cleaned, loaded into validated base tables, built into a
borrower-centred star schema and answered with portfolio reports; see
``loanbook.jobs`` for the runnable jobs.
"""
