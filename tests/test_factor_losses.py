"""The loss per iteration is read off one join of the ratings with all factors."""

from pyspark.sql import functions as F

from clickwise.operators import factorization


def test_losses_equal_those_of_each_model(spark):
    observed = spark.range(60).select((F.col("id") % 9).cast("int").alias("uid"), (F.col("id") % 7).cast("int").alias("cid"),
                                      (F.rand(3) + 0.1).alias("rating")).checkpoint()
    fits = [factorization._als(3, t, 0.05, 1).fit(observed) for t in (1, 4)]
    want = [m.transform(observed).agg(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).first()[0] for m in fits]
    got = factorization._train_losses(fits, observed)
    assert all(abs(a - b) < 1e-6 for a, b in zip(got, want, strict=True)) and got[1] < got[0]
