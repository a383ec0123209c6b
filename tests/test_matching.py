"""The customers in these tests are made up."""

from starledger.operators.matching import match_records

KIND = "id string, name string, city string, code string, segment string"


def matches(spark, first, second):
    found = match_records(spark.createDataFrame(first, KIND), spark.createDataFrame(second, KIND), "id", "name", ["city", "code"], ["segment"])
    return {(r["id"], r["matched_id"]) for r in found.collect()}


def test_names_are_matched_despite_spelling(spark):
    given, families = ["Zoé", "Björn", "Ayo", "Malo", "Fenna"], ["Grimmere", "Vaskholm", "Ostson", "Dégate", "Iversow", "Kellquist"]
    first = [(f"a{i}", f"{given[i % 5]} {families[i % 6]}", f"town {i % 7}", f"{i % 7:05d}", "Consumer" if i % 2 else "Corporate") for i in range(30)]
    second = [(f"b{i}", " ".join(name.upper().replace("É", "E").split()[::-1])[: -1 if i % 3 else None], *rest) for i, (_, name, *rest) in enumerate(first)]
    odd = [("n1", None, "town 1", "00001", "Consumer"), ("n2", "", None, None, None), ("n3", "Quite Another", "town 1", "00001", "Consumer")]
    found = matches(spark, [*first, *odd[:2]], [*second, *odd])
    assert {m for m in found if m[0][1:] != m[1][1:]} == set()
    assert len(found) >= 27


def test_equal_fits_are_left_open_and_empty_lists_match_nothing(spark):
    twins = [("a1", "Ayo Dean", "X", "1", "s"), ("a2", "Ayo Dean", "X", "1", "s"), ("a3", "Wren Cole", "Y", "2", "s")]
    assert matches(spark, twins, [("b", "DEAN AYO", "X", "1", "s"), ("c", "COLE WREN", "Y", "2", "s")]) == {("c", "a3")}
    assert matches(spark, [], twins) == matches(spark, twins, []) == set()
