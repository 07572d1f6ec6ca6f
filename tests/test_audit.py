import pyarrow.parquet as pq

from strata.operators import quality
from strata.sources import tables


def test_schema_check_reports_every_mismatch(spark):
    # A made-up incoming table: one column retyped, one missing, one extra.
    found = spark.createDataFrame([], "load_id int, date_effet string, commentaire string, extra int")
    rows = {r["column_name"]: (r["type_attendu"], r["type_trouve"], r["statut"])
            for r in quality.compare_schema(spark, "chargements",
                                            tables.EXPECTED_SCHEMAS["chargements"],
                                            found.schema).collect()}
    assert rows == {"load_id": ("int", "int", "ok"),
                    "date_effet": ("date", "string", "type"),
                    "horodatage": ("timestamp", None, "absente"),
                    "commentaire": ("string", "string", "ok"),
                    "extra": (None, "int", "inattendue")}
