"""Customer records that belong to the same person.

Two records match if their birth dates are equal and their names differ by at most one
character. Names within one edit of each other always share a form: the name
itself, or the name without one of its characters. So matches are found by a join
on birth date and form, not by comparing all records of a birth date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.graph import smallest_linked
from strata.session import checkpointed


def person_name(first: str, last: str) -> Column:
    """First and last name joined, without blanks and tabs, in lower case; empty if both are missing."""
    return F.lower(F.translate(F.concat(F.coalesce(first, F.lit("")), F.coalesce(last, F.lit(""))), " \t", ""))


def same_person(records: DataFrame) -> DataFrame:
    """Group ``records`` (record_id, first_name, last_name, birthdate) by person.

    Matches chain: records linked by a row of them are one person, named by its
    smallest ``record_id``. Records without a birth date or a name match no other.
    Equal records are put together first, so a name that is very common on one date
    takes part in the search once. Returns record_id, person_id and the number of
    the person's ``records``.
    """
    named = records.select("record_id", "birthdate", person_name("first_name", "last_name").alias("name"))
    known = F.col("birthdate").isNotNull() & (F.col("name") != "")
    named = checkpointed(named.withColumn("own", F.when(~known, F.col("record_id"))))
    same = ["birthdate", "name", "own"]
    distinct = checkpointed(named.groupBy(*same).agg(F.min("record_id").alias("id"), F.count("*").alias("copies")))

    shorter = F.transform(F.sequence(F.lit(1), F.length("name")),
                          lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    forms = (distinct.where("own is null")
             .select("birthdate", "id", "name", F.explode(F.array_distinct(F.concat(F.array("name"), shorter))).alias("form")))
    other = forms.select("birthdate", "form", F.col("id").alias("b"), F.col("name").alias("other"))
    links = (forms.withColumnRenamed("id", "a").join(other, ["birthdate", "form"])
             .where((F.col("a") < F.col("b")) & (F.levenshtein("name", "other", 1) >= 0)).select("a", "b"))

    groups = smallest_linked(links)
    persons = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        *same, "copies", F.coalesce("smallest", "id").alias("person_id"))
    sizes = persons.groupBy("person_id").agg(F.sum("copies").alias("records"))
    found = persons.join(sizes, "person_id").select(*[F.col(c).alias(f"_{c}") for c in same], "person_id", "records")
    equal = [named[c].eqNullSafe(found[f"_{c}"]) for c in same]
    return named.join(found, equal).select("record_id", "person_id", "records")
