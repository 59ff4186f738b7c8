"""Many trades, made up for the tests."""

from pyspark.sql import functions as F

from feedgate.custody import TRADES
from tests.builders import make_df, trade


def generate_valid_trades(spark, row_count, key_expr="concat('TXN', n)"):
    """Generate staged trades that differ only by ID, a SQL expression over the row number ``n``."""
    template_df = make_df(spark, TRADES.staging, [trade()])
    numbered_df = template_df.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(row_count)))
    )
    return numbered_df.withColumn(TRADES.key, F.expr(key_expr)).drop("n")
