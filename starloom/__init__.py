"""starloom: a Spark-native loader and reporter for a dimensional e-commerce warehouse.

Raw extract feeds are cleaned and validated into typed staging rows, customers are
kept as a type 2 slowly changing dimension, lookup dimensions grow with stable ids,
order, order-line and stock facts are upserted, and reports are computed over the
result.  Every step is a DataFrame transformation; only the functions in
``starloom.sources`` and ``starloom.plans.warehouse`` touch storage.
"""

__version__ = "0.1.0"
