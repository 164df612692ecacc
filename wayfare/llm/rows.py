"""Drop whole rows by their keys."""

from pyspark.sql import DataFrame

from wayfare.operators.joins import broadcast_if_small, same_values

#: Keys sent to every task at most; at some 100 bytes each they take 100 MB there.
SENT_KEYS = 1_000_000


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose keys are not in ``gone``, a stored table of keys; NULL equals NULL.

    Up to ``SENT_KEYS`` keys go to the tasks and the texts stay where they are.
    Only beyond that both sides are shuffled.
    """
    return docs.join(broadcast_if_small(gone, SENT_KEYS), same_values(docs, gone, gone.columns), "left_anti")
