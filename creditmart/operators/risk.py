"""Labels with the features known at booking, and how well each feature separates defaulted from sound loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.cleaning import normalize_key
from creditmart.operators.features import HOT_KEY_ROWS, find_hot_keys, left_join_spread
from creditmart.operators.statistics import running_counts

#: Feature columns that are lists, or texts that hold one.
LISTS = ("Type_of_Loan", "Loan_Types")


def labelled_features(labels: DataFrame, features: DataFrame, label_mob: int = 6, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Each label with its customer's feature rows of the latest month up to the loan's booking.

    Labels stand at month on book ``label_mob``, so booking was that many months earlier. Later features never count. One row
    per label and feature row, repeats included; a label without earlier features has NULLs. The latest month is
    found among distinct customers and months, so neither a customer with very many labels nor one with very many
    feature rows is gathered for that.
    """
    labels = labels.withColumns({"_key": normalize_key("Customer_ID"), "_booked": F.add_months("snapshot_date", -label_mob)})
    held = features.select(F.col("Customer_ID").alias("_key"), F.col("snapshot_date").alias("_booked")).distinct()
    dates = held.withColumn("_held", F.col("_booked")).unionByName(labels.select("_key", "_booked").distinct(), allowMissingColumns=True)
    so_far = Window.partitionBy("_key").orderBy("_booked").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = dates.withColumn("feature_date", F.max("_held").over(so_far)).where("_held IS NULL").select("_key", "_booked", "feature_date")
    dated = labels.join(latest, ["_key", "_booked"], "left")
    known = features.withColumnsRenamed({"Customer_ID": "_key", "snapshot_date": "feature_date"})
    keys = ["_key", "feature_date"]
    hot = find_hot_keys({"features": known}, keys, hot_key_rows)["features"]
    rows = left_join_spread(dated, known, keys, hot, hot_key_rows)
    return rows.select("loan_id", "Customer_ID", "label", "label_def", "snapshot_date", "feature_date", *[c for c in known.columns if c not in keys])


def weight_of_evidence(labelled: DataFrame, bins: int = 10) -> DataFrame:
    """(feature, bin, n_rows, n_defaults, woe, information_value) of labelled rows that have features.

    Texts are their own bins. A number's bin is the part of ``bins`` equal ones that its rank falls in, equal values
    together. NULLs have a bin of their own. Only counts of distinct values are sorted, spread over tasks.
    """
    rows = labelled.where(F.col("feature_date").isNotNull())
    names = [n for n in labelled.columns[labelled.columns.index("feature_date") + 1:] if n not in LISTS]
    kinds = dict(labelled.dtypes)
    texts, numbers = [n for n in names if kinds[n] == "string"], [n for n in names if kinds[n] != "string"]
    sums = F.count(F.lit(1)).alias("c"), F.count_if(F.col("label") == 1).alias("bad")
    long = lambda cols, kind: rows.select("label", *[F.col(c).cast(kind) for c in cols]).unpivot(["label"], cols, "column", "value").groupBy("column", "value").agg(*sums)
    counted = long(numbers, "double")
    ranked = running_counts(counted.where(F.col("value").isNotNull()))
    size = ranked.groupBy("column").agg(F.max("until").alias("size"))  # a row for each feature
    part = F.call_function("div", bins * F.col("until") + F.col("size") - 1, F.col("size"))
    binned = ranked.join(F.broadcast(size), "column").select("column", part.cast("string").alias("bin"), "c", "bad")
    missing = counted.where(F.col("value").isNull()).select("column", F.lit(None).cast("string").alias("bin"), "c", "bad")
    named = long(texts, "string").select("column", F.col("value").alias("bin"), "c", "bad")
    found = binned.union(missing).union(named).groupBy(F.col("column").alias("feature"), "bin").agg(F.sum("c").alias("n_rows"), F.sum("bad").alias("n_defaults"))
    whole = Window.partitionBy("feature")
    bad, sound = F.sum("n_defaults").over(whole), F.sum(F.col("n_rows") - F.col("n_defaults")).over(whole)
    g = F.try_divide(F.col("n_rows") - F.col("n_defaults") + 0.5, sound)
    b = F.try_divide(F.col("n_defaults") + 0.5, bad)
    found = found.withColumns({"_g": g, "_b": b}).withColumn("woe", F.log(F.try_divide("_g", "_b")))
    value = F.sum((F.col("_g") - F.col("_b")) * F.col("woe")).over(whole)
    return found.select("feature", "bin", "n_rows", "n_defaults", "woe", value.alias("information_value"))
