"""voucherflow: Spark jobs that turn raw voucher-marketplace order feeds into
clean orders, a one-row-per-customer model, revenue reports and quality audits.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst plans the whole chain and no row passes
through Python.
"""

__version__ = "0.1.0"
