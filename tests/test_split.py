from segdrivers.operators.split import split, with_split_flag


def test_keyed_split_is_disjoint_complete_and_layout_free(spark):
    df = spark.range(1, 3001).withColumnRenamed("id", "response_id")
    train, test = split(df)
    a = {r[0] for r in train.collect()}
    b = {r[0] for r in test.collect()}
    assert not a & b and len(a | b) == 3000
    again, _ = split(df.repartition(5))
    assert {r[0] for r in again.collect()} == a
    flagged = {r["response_id"] for r in with_split_flag(df).filter("is_train").collect()}
    assert flagged == a


def test_random_split_without_key(spark):
    df = spark.range(0, 1000)
    train, test = split(df, key=None)
    a = {r[0] for r in train.collect()}
    b = {r[0] for r in test.collect()}
    assert not a & b and len(a | b) == 1000
