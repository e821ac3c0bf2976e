"""Merging of aircraft that the dimension holds under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_ids(dim: DataFrame) -> DataFrame:
    """Every id (aircraft_id) of a code stored under several ids, with kept_id, the smallest of them."""
    kept = (dim.where("transponder_hex IS NOT NULL").groupBy("transponder_hex")
            .agg(F.min("aircraft_id").alias("kept_id"), F.max("aircraft_id").alias("last_id"))
            .where("kept_id < last_id").drop("last_id"))
    return dim.where("aircraft_id IS NOT NULL").join(kept, "transponder_hex").select(
        "aircraft_id", "kept_id", "transponder_hex").distinct()


def one_row_per_code(dim: DataFrame) -> DataFrame:
    """The dimension with the row of the smallest id for each code; rows without a code stay."""
    order = F.struct(F.col("aircraft_id").isNull(), F.col("aircraft_id"))
    coded = dim.where("transponder_hex IS NOT NULL").groupBy("transponder_hex").agg(
        F.min_by(F.struct(*dim.columns), order).alias("r"))
    return dim.where("transponder_hex IS NULL").unionByName(coded.select("r.*"))


def latest_live_rows(live: DataFrame, ids: DataFrame) -> DataFrame:
    """Per repeated aircraft (kept_id), its live row of the latest contact as struct `r`."""
    newest = F.struct("last_contact_ts", F.negative("aircraft_ref_id"))
    return (live.join(ids, live["aircraft_ref_id"] == ids["aircraft_id"]).groupBy("kept_id")
            .agg(F.max_by(F.struct(*live.columns), newest).alias("r")))


def redirect_live(live: DataFrame, ids: DataFrame) -> DataFrame:
    """Live rows with one row, under the kept id, for each repeated aircraft."""
    others = live.join(ids, live["aircraft_ref_id"] == ids["aircraft_id"], "left_anti")
    merged = latest_live_rows(live, ids).select("kept_id", "r.*").drop("aircraft_ref_id")
    return others.unionByName(merged.withColumnRenamed("kept_id", "aircraft_ref_id"))


def redirect_sessions(sessions: DataFrame, ids: DataFrame) -> DataFrame:
    """Flights with removed ids replaced by the kept ones."""
    target = ids.where("aircraft_id <> kept_id").select(F.col("aircraft_id").alias("aircraft_ref_id"), "kept_id")
    return (sessions.join(target, "aircraft_ref_id", "left")
            .withColumn("aircraft_ref_id", F.coalesce("kept_id", "aircraft_ref_id")).select(*sessions.columns))


def removed_aircraft(ids: DataFrame, live: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per removed id: what replaces it, its flights, and where the remaining live row came from."""
    flights = sessions.groupBy(F.col("aircraft_ref_id").alias("aircraft_id")).agg(F.count(F.lit(1)).alias("n"))
    source = latest_live_rows(live, ids).select("kept_id", F.col("r.aircraft_ref_id").alias("live_from_id"))
    return (ids.where("aircraft_id <> kept_id").join(flights, "aircraft_id", "left").join(source, "kept_id", "left")
            .select(F.col("aircraft_id").alias("removed_id"), "kept_id", "transponder_hex",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_flights"), "live_from_id"))
