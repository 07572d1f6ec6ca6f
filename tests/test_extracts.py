import pytest

from strata.operators import csv_lines
from strata.operators import csv_lines
from strata.plans import extracts, reference_sql
from tests.compare import assert_same

JOBS_WITH_SQL = [
    ("csv_scan_ventes", extracts.csv_scan_ventes),
    ("csv_scan_clients", extracts.csv_scan_clients),
    ("csv_rejects", extracts.csv_rejects),
]


def test_every_data_line_lands_once(spark, medium_root):
    lines = csv_lines.data_lines(extracts.tables.csv_lines(spark, medium_root)).count()
    out = (extracts.csv_scan_ventes(spark, medium_root).count()
           + extracts.csv_scan_clients(spark, medium_root).count()
           + extracts.csv_rejects(spark, medium_root).count())
    assert out == lines


def test_small_lines(spark):
    # Made-up extract lines covering each rule.
    rows = [("ventes_x.csv", 1, "﻿vente_id,client_id,produit_id,date_vente,quantite,montant_total,created_at"),
            ("ventes_x.csv", 2, "1,2,3,2024-01-01 10:00:00.5,1,9.90,2024-01-01 10:00:00\r"),
            ("ventes_x.csv", 3, "2,,3,2024-02-30 10:00:00,1,9.90,2024-01-01 10:00:00"),
            ("ventes_x.csv", 4, "3,2,3,2024-01-01 10:00:00,1,9,90,2024-01-01 10:00:00"),
            ("ventes_x.csv", 5, ""),
            ("ventes_x.csv", 6, "\r"),
            ("ventes_x.csv", 7, "4,,,,,-1.5,"),
            ("ventes_x.csv", 8, "99999999999999999999,1,1,,,,"),
            ("autre.csv", 2, "a,b")]
    lines = spark.createDataFrame(rows, "fichier string, num_ligne int, ligne string")
    good, bad = csv_lines.parse_lines(csv_lines.data_lines(lines.where("fichier like 'ventes_%'")),
                                      extracts.SALES_FILE_SCHEMA)
    assert sorted(r["num_ligne"] for r in good.collect()) == [2, 7]
    assert {r["num_ligne"]: r["raison"] for r in bad.collect()} == {3: "type", 4: "champs", 8: "type"}
    row7 = [r for r in good.collect() if r["num_ligne"] == 7][0]
    assert str(row7["montant_total"]) == "-1.50" and row7["client_id"] is None


def test_fields_ending_in_a_carriage_return_are_rejected(spark):
    made_up = spark.createDataFrame([("1\r",), ("1",), ("1\n",)], "raw string")
    value, ok = csv_lines.parse_field(made_up["raw"], "int")
    assert [tuple(r) for r in made_up.select(value, ok).collect()] == [(None, False), (1, True), (None, False)]
