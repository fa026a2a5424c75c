from segdrivers.operators.ranking import top_feature_arrays, top_features


def test_top_k_by_magnitude_keeps_sign_and_slot_ties(spark):
    rows = [("s", "m", 0, "a", 0.5), ("s", "m", 1, "b", -2.0), ("s", "m", 2, "c_indexed", 2.0), ("s", "m", 3, "d", 0.0)]
    coefs = spark.createDataFrame(rows, "segment string, model string, slot int, feature string, coefficient double")
    ranked = top_features(coefs, 3).orderBy("rank").collect()
    assert [r["feature"] for r in ranked] == ["b", "c_indexed", "a"]
    assert [r["coefficient"] for r in ranked] == [-2.0, 2.0, 0.5]
    arr = top_feature_arrays(top_features(coefs, 3)).first()["top_features"]
    assert arr == ["b", "c_indexed", "a"]
