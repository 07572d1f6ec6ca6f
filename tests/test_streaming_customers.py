from pyspark.sql import functions as F

from strata.plans import history
from strata.sources import calendar, tables
from strata.streaming import customers
from tests.compare import normalise, spark_rows


def test_loads_landed_in_pieces_and_late(spark, small_root, tmp_path):
    landing, base, checkpoint = (str(tmp_path / n) for n in ("landing", "dim", "checkpoint"))
    loads = calendar.read_loads(spark, small_root, up_to=4)
    extracts = tables.customer_extracts(spark, small_root)
    even = F.col("client_id") % 2 == 0
    pieces = [extracts.where("load_id = 1").repartition(3),
              extracts.where((F.col("load_id") == 2) & even),
              extracts.where("load_id = 4"),
              # The rest of load 2 and all of load 3 arrive after load 4.
              extracts.where((F.col("load_id") == 2) & ~F.coalesce(even, F.lit(False))),
              extracts.where("load_id = 3"),
              extracts.where("load_id = 2")]
    for piece in pieces:
        piece.write.mode("append").parquet(landing)
        customers.maintain_dimension(customers.read_extracts(spark, landing), loads, base, checkpoint)
    expected = history.scd2_merge(spark, small_root, 4, lake=str(tmp_path / "lake"))
    assert normalise(spark_rows(customers.dimension(spark, base))) == normalise(spark_rows(expected))
    assert customers.applied_loads(spark, base) == [1, 2, 3, 4]
