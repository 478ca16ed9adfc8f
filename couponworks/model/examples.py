"""Training example preparation: random splits, feature vectors and aggregation of duplicates.

The six features have low cardinality, so a log of any size has few distinct examples. They are
counted in one scan, and training and evaluation then use the counts as sample weights. This gives
the same results as using the raw rows, and the solver never iterates over the log.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponworks.operators.features import MODEL_INPUTS, add_label, add_model_inputs
from couponworks.operators.redemptions import get_receipts
from couponworks.operators.tables import union_tables
from couponworks.sources.logs import ROW_KEY

SEED = 42
TRAIN_FRACTION = 0.8

# Sample weight column: the number of log rows that each aggregated example represents.
WEIGHT_COLUMN = "weight"

_RANDOM_RESOLUTION = 2**53


def assign_splits(
    log_df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``: ``train`` with probability ``train_fraction``, else ``validation``.

    No shuffle or sort is needed, and duplicate rows are assigned independently.
    """
    split_name = F.when(
        _deterministic_uniform(log_df, seed) < train_fraction, "train"
    ).otherwise("validation")
    return log_df.withColumn("split_name", split_name).drop(ROW_KEY)


def assign_folds(log_df: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold``, sampled uniformly from 0 to ``folds - 1``."""
    return log_df.withColumn(
        "fold", (_deterministic_uniform(log_df, seed) * folds).cast("int")
    ).drop(ROW_KEY)


def add_inputs_and_label(log_df: DataFrame, calendar: bool = False) -> DataFrame:
    """Add the six model inputs and the label."""
    return add_label(add_model_inputs(log_df, calendar), calendar)


def assemble_features(inputs: DataFrame) -> DataFrame:
    """Assemble the six model inputs, in order, into the MLlib vector column ``features``."""
    return inputs.withColumn("features", array_to_vector(F.array(*MODEL_INPUTS)))


def count_examples(
    log_df: DataFrame, *group_cols: str, calendar: bool = False
) -> DataFrame:
    """Group by ``group_cols``, model inputs and label, with the row count as ``weight``.

    Under the digit rules every row is an example, including purchases without a coupon. Under the
    calendar rules only valid receipts are, as other rows are easy negatives that inflate
    validation metrics.
    """
    eligible_df = get_receipts(log_df) if calendar else log_df
    grouped = add_inputs_and_label(eligible_df, calendar).groupBy(
        *group_cols, *MODEL_INPUTS, "label"
    )
    return grouped.agg(F.count("*").alias(WEIGHT_COLUMN))


def merge_example_counts(
    *example_dfs: DataFrame, inputs: tuple[str, ...] = MODEL_INPUTS
) -> DataFrame:
    """Union weighted examples and sum their weights by ``inputs`` and label, dropping other keys."""
    return (
        union_tables(example_dfs)
        .groupBy(*inputs, "label")
        .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
    )


def _deterministic_uniform(log_df: DataFrame, seed: int) -> Column:
    """Return a uniform value in [0, 1) derived only from the seed and the row's input position.

    A retried task therefore produces the same values. Without the reader's row key, this falls
    back to the row's position in the DataFrame, which must then not have been shuffled.
    """
    row_id = (
        F.col(ROW_KEY) if ROW_KEY in log_df.columns else F.monotonically_increasing_id()
    )
    return (
        F.pmod(F.xxhash64(F.lit(seed), row_id), _RANDOM_RESOLUTION) / _RANDOM_RESOLUTION
    )
