"""DataFrame operators: payload profiles and schema inference, nested-data expansion and
flattening, the SELECT list, grouped aggregates, repeated-line detection and type helpers.

Each operator builds Spark expressions from schemas known on the driver; the rows stay in
Spark and no operator needs a shuffle unless its result is grouped.
"""
