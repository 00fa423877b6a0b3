"""DataFrame-to-DataFrame transformations.

By convention, a ``feed`` argument has the six raw columns and is unvalidated. A ``readings``
argument holds complete, enriched rows, as returned by
:func:`loadledger.operators.prepare.prepare_readings` and persisted in the store. Operators that
measure consumption filter out readings labelled anomalous internally.

The data is heavily skewed: uncommissioned units share a single meter id, which can account for a
third of all rows. Windows are therefore partitioned by meter only after aggregating to one row per
hour or day; finer-grained operations use :mod:`loadledger.operators.ordering`.
"""
