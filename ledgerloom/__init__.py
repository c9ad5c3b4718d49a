"""ledgerloom: bulk onboarding and reconciliation of business spreadsheets on Spark.

Sheets exported from spreadsheets (orders, invoices, journals, stock moves) are
cleaned, grouped into documents, matched to master tables through prioritised
lookups and turned into reviewable change plans: what to create, update, skip
or reject, and why.  Every operator takes and returns DataFrames and builds a
lazy plan for Catalyst; nothing is collected to the driver.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside tasks (pandas UDFs, partition parsers) are shipped
# by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
