"""One spelling per city, so regional reports don't split a city over its spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def tidy_city(city: Column, state: Column) -> Column:
    """The city in lower case without blanks around it or its own state (", SP", "/sp") at its end."""
    blank = F.lit(" ")
    trimmed = F.btrim(city, blank)
    head = F.rtrim(F.left(trimmed, F.length(trimmed) - F.length(state)), blank)
    named = (F.lower(F.right(trimmed, F.length(state))) == F.lower(state)) & F.right(head, F.lit(1)).isin(",", "/")
    return F.lower(F.when(named, F.rtrim(F.left(head, F.length(head) - 1), blank)).otherwise(trimmed))


@F.pandas_udf(StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """The names without combining marks, after canonical decomposition."""
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name)
                                          if not unicodedata.category(c).startswith("M")))


def standardize_cities(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """party, party_id, state and city of every customer and seller, with one name per city.

    Tidied names of one state that differ only in accents are one city; it is
    called as on most rows of the three tables together, ties going to the
    first name in code-point order. Identical rows count once. Accents, for
    which Spark has no function, are removed from distinct names only: these
    are few however many customers there are.
    """
    def tidied(table: DataFrame, prefix: str, *keep: Column) -> DataFrame:
        state = F.col(f"{prefix}_state")
        return table.distinct().select(*keep, state.alias("state"), tidy_city(F.col(f"{prefix}_city"), state).alias("name"))

    parties = [tidied(table, party, F.lit(party).alias("party"), F.col(f"{party}_id").alias("party_id"))
               for table, party in ((customers, "customer"), (sellers, "seller"))]
    parties = parties[0].unionByName(parties[1])
    places = parties.select("state", "name").unionByName(tidied(geolocation, "geolocation"))
    names = (places.where("name is not null").groupBy("state", "name").agg(F.count("*").alias("n"))
             .withColumn("plain", without_accents("name")))
    cities = (names.groupBy("state", "plain").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("city"),
                                                  F.collect_set("name").alias("spellings"))
              .select(F.col("state").alias("city_state"), "city", F.explode("spellings").alias("spelling")))
    same = F.col("state").eqNullSafe(F.col("city_state")) & (F.col("name") == F.col("spelling"))
    return parties.join(cities, same, "left").select("party", "party_id", "state", "city")


def _tidied_sql(table: str, prefix: str, party: str) -> str:
    city, state = f"trim({prefix}_city, ' ')", f"{prefix}_state"
    ending = f"'[ ]*[,/][ ]*' || regexp_escape({state}) || '$'"
    return (f"SELECT {party}, {state} AS state, lower(CASE WHEN {state} IS NULL THEN {city} "
            f"ELSE regexp_replace({city}, {ending}, '', 'i') END) AS name FROM (SELECT DISTINCT * FROM {table})")


STANDARDIZE_CITIES_SQL = f"""
WITH p AS ({_tidied_sql("customers", "customer", "'customer' AS party, customer_id AS party_id")}
           UNION ALL {_tidied_sql("sellers", "seller", "'seller', seller_id")}),
n AS (SELECT state, name, strip_accents(name) AS plain, count(*) AS n FROM (
        SELECT state, name FROM p UNION ALL
        SELECT state, name FROM ({_tidied_sql("geolocation", "geolocation", "1 AS one")}))
      WHERE name IS NOT NULL GROUP BY state, name),
c AS (SELECT state, name, first_value(name) OVER (PARTITION BY state, plain ORDER BY n DESC, name) AS city FROM n)
SELECT party, party_id, p.state, city FROM p LEFT JOIN c ON p.state IS NOT DISTINCT FROM c.state AND p.name = c.name
"""
