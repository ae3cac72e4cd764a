from txscore.sources import card_csv

HEADER = '"Time","V1","V2","V3","V4","V5","V6","V7","V8","V9","V10","V11","V12","V13","V14","V15","V16","V17","V18","V19","V20","V21","V22","V23","V24","V25","V26","V27","V28","Amount","Class"'


def line(values, cls='"0"'):
    return ",".join(values) + "," + cls


GOOD = ["1.0"] + ["0.5"] * 28 + ["12.5"]

# Made-up CSV lines covering the damage seen in raw extracts.
LINES = [
    (1, HEADER),
    (2, line(GOOD)),
    (3, line(GOOD) + "\r"),
    (4, ""),
    (5, HEADER),
    (6, line(GOOD[:-3])),
    (7, line(GOOD) + ","),
    (8, line(["1.0", "NA"] + ["0.5"] * 27 + ["12.5"])),
    (9, line(["1.0", '"1,5"'] + ["0.5"] * 27 + ["12.5"])),
    (10, line(["1.0", ""] + ["0.5"] * 27 + ['"12.5"'], "1")),
    (11, line(GOOD, '"2"')),
    (12, line(["1e3", "-2.5E-2"] + ["0.5"] * 27 + ["abc"])),
]


def parsed(spark):
    return card_csv.parse_card_lines(spark.createDataFrame(LINES, "line_no long, line string"))


def test_valid_lines_are_typed(spark):
    rows = {r.line_no: r for r in card_csv.valid_card_rows(parsed(spark)).collect()}
    assert sorted(rows) == [2, 3, 10]
    assert rows[2].Time == 1.0 and rows[2].Amount == 12.5 and rows[2].Class == 0
    assert rows[10].V1 is None and rows[10].Amount == 12.5 and rows[10].Class == 1


def test_invalid_lines_have_reasons(spark):
    bad = {r.line_no: r.reason for r in card_csv.invalid_card_lines(parsed(spark)).collect()}
    assert bad == {6: "field_count", 7: "field_count", 8: "bad_value", 9: "bad_value", 11: "bad_value", 12: "bad_value"}


def test_round_trip_is_exact(spark, tmp_path):
    rows = card_csv.valid_card_rows(parsed(spark))
    path = str(tmp_path / "cards")
    card_csv.write_csv(rows, path)
    from txscore.plans.cards import CSV_ROW_SCHEMA

    back = card_csv.read_csv(spark, path, CSV_ROW_SCHEMA)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_lines_of_many_fields_end_as_field_count(spark):
    """Lines as an upstream fault might join them, made up for the test."""
    n = 100_000
    lines = [(1, HEADER), (2, ",".join(['"1"'] * n)), (3, ",".join(["1"] * n)), (4, '"' + ",".join(["1"] * n)), (5, line(GOOD))]
    feed = spark.createDataFrame(lines, "line_no long, line string")
    for rows in (card_csv.parse_card_lines(feed), card_csv.parse_card_feed(feed).where("line_no > 1")):
        assert {r.line_no: r.reason for r in rows.select("line_no", "reason").collect()} == {2: "field_count", 3: "field_count", 4: "field_count", 5: None}


def test_a_comma_is_quoted_if_an_odd_number_of_quotes_follows(spark):
    fields = spark.createDataFrame([('1,"2,3",4',), ('a"b,c',), ('a,"b',)], "s string").select(card_csv._fields(card_csv.F.col("s")))
    assert [r[0] for r in fields.collect()] == [["1", "2;3", "4"], ['a"b', "c"], ['a;"b']]
