"""Entity resolution for renamed repositories and author name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.functions.text import is_named_author
from forgemart.operators.joins import lookup
from forgemart.quality.audits import audit_repo_names
from forgemart.runtime import checkpoint


def resolve_renamed_repos(
    repositories: DataFrame,
    commits: DataFrame,
    issues: DataFrame,
    repo_records: DataFrame,
) -> DataFrame:
    """Map each unmatched repository name to the repository last recorded under that name.

    A stored repository keeps its original name, so activity fetched after a rename is orphaned.
    ``candidates`` counts the repositories ever recorded under the name; above 1, the match is
    ambiguous. ``stored_name`` is null if the repository is not stored yet.
    """
    orphans = audit_repo_names(repositories, commits, issues).filter(
        F.col("matches") == 0
    )
    latest_repo_by_name = (
        repo_records.dropna(subset=["id", "name"])
        .groupBy(F.col("name").alias("repo_name"), "id")
        .agg(F.max("seq").alias("seq"))
        .groupBy("repo_name")
        .agg(F.count("*").alias("candidates"), F.max_by("id", "seq").alias("repo_id"))
    )
    matched = orphans.join(latest_repo_by_name, "repo_name", "left").fillna(
        0, ["candidates"]
    )
    stored_names = repositories.select(
        "repo_id", F.col("repo_name").alias("stored_name")
    )
    return lookup(matched, stored_names, "repo_id").select(
        "repo_name", "commits", "issues", "candidates", "repo_id", "stored_name"
    )


def find_author_name_variants(commits: DataFrame) -> DataFrame:
    """Find author names that differ only in case, surrounding spaces or Unicode form.

    Names match if Unicode collation finds no difference in base letter, accent or variant.
    Composed and decomposed accents compare equal and invisible control characters are ignored,
    but hiragana differs from katakana and full-width letters differ from half-width ones.

    Reports count these variants as different authors. Each row gives the canonical name in
    ``usual_name``: the variant with the most commits, with ties broken by name in ascending order.
    """
    named_commits = commits.filter(is_named_author(F.col("author_name")))
    names = checkpoint(
        named_commits.groupBy("author_name").agg(F.count("*").alias("commits"))
    )
    names = names.withColumn(
        "person", F.collate(F.lower(F.trim("author_name")), "UNICODE")
    )
    authors = names.groupBy("person").agg(
        F.expr("min(struct(-commits, author_name)).author_name AS usual_name"),
        F.count("*").alias("spellings"),
        F.sum("commits").alias("total_commits"),
    )
    return lookup(names, authors.filter("spellings > 1"), "person", "inner").drop(
        "person"
    )
