import random
from collections import Counter

import pytest

from mdflow.operators.relational import both_skew_join
from mdflow.plans.person import current_attributes


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_rows", [20, 1_000_000])
def test_hot_keys_on_either_side_give_the_same_rows(spark, how, hot_rows):
    rng = random.Random(2)
    keys = lambda hot, n: [rng.choice([*hot, *range(30), None]) for _ in range(n)] + [hot[0]] * 60
    left = spark.createDataFrame([(k, i) for i, k in enumerate(keys([1, 100], 200))], "k int, a int")
    right = spark.createDataFrame([(k, i // 2) for i, k in enumerate(keys([2, 1, 200], 200))], "k int, b int")
    got = both_skew_join(left, right, ["k"], how, hot_rows, salts=4)
    assert got.columns == ["k", "a", "b"]
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, left.join(right, "k", how).collect()))


def test_an_entity_with_most_names_keeps_all_its_rows(spark):
    persons = spark.createDataFrame([(i, f"E{i}") for i in range(20)], "objid long, ent_id string")
    names = spark.createDataFrame([(3 if i % 4 else i % 20, "L", 1, f"n{i}", None, None) for i in range(400)],
                                  "objid long, name_type string, current_flag int, last_name string, first_name string, middle_name string")
    homes = spark.createDataFrame([(5, "Home", 1, f"s{i}", None, None, None, None) for i in range(100)],
                                  "objid long, addr_type string, current_flag int, street string, other_designation string, city string, state_code_id long, zip string")
    plain, split = (Counter(map(tuple, current_attributes(persons, names, homes, hot_rows=n).collect())) for n in (10 ** 6, 30))
    assert plain == split and sum(r[0] == 3 for r in split.elements()) == 300 and any(r[2] is None for r in split)
