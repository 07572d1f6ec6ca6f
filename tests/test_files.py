from strata.sources import files

SCHEMA = "vente_id bigint, montant_total decimal(18,2), date_vente timestamp_ntz"


def test_read_csv_keeps_bad_lines_aside(spark, tmp_path):
    path = tmp_path / "ventes_test.csv"
    # Made-up extract lines: two good, one with a bad number, one with a bad date.
    path.write_text("vente_id,montant_total,date_vente\n"
                    "1,10.50,2024-01-01 10:00:00.123456\n"
                    "2,x,2024-01-01 10:00:00\n"
                    "3,7.00,2024-01-01 11:00:00\n"
                    "4,1.00,31/01/2024 10:00:00\n")
    rows = files.read_csv(spark, str(path), SCHEMA).cache()
    good, bad = files.split_corrupt(rows)
    assert sorted(r["vente_id"] for r in good.collect()) == [1, 3]
    assert sorted(r["ligne"] for r in bad.collect()) == ["2,x,2024-01-01 10:00:00",
                                                         "4,1.00,31/01/2024 10:00:00"]
