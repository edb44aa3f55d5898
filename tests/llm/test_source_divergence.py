"""The audit of sources against SQL over the same documents."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from tests.conftest import sample
from tests.rows import diff, python_rows, spark_rows
from tickstream.llm import queries, source_divergence
from tickstream.llm.source_divergence import SOURCE_DIVERGENCE_SQL, audit_sources


def by_sql(documents):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS {documents}") if isinstance(documents, str) else con.register("documents", documents)
    return python_rows(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_of_table(spark, folder):
    got = spark_rows(queries.source_audit(spark, sample(folder)))
    want = by_sql(f"SELECT * FROM '{sample(folder)}/documents.parquet'")
    assert got and got == want, diff(got, want)


def test_small_blocks_and_odd_rows(spark, monkeypatch):
    # Made-up documents of 50 sources; one language has no term in ten documents, one only a single source.
    for name, value in (("CELLS", 900), ("GROUPS", 7), ("LEVELS", 40), ("HELD_TERMS", 100)):
        monkeypatch.setattr(source_divergence, name, value)
    rng = np.random.default_rng(5)
    words = ["the", "The", "É", "é", "naïve", "x1y", "中文", "don't", "under_score", "-", "9"]
    rows = [(i, " ".join(rng.choice(words, 20)), "en", f"s{i % 50}") for i in range(400)]
    rows += [(1000 + i, "a b c", None, f"s{i}") for i in range(4)] + [(2000 + i, "word", "de", None) for i in range(12)]
    rows += [(3000, None, "en", None), (3001, "", "en", "empty"), (3002, "the " * 30_000, "en", "s1")]
    df = spark.createDataFrame([(*row, 0, 0) for row in rows], "doc_id long, text string, lang string, source string, n int, total int")
    got, want = spark_rows(audit_sources(df)), by_sql(df.toPandas())
    assert got == want, diff(got, want)
    assert audit_sources(df.limit(0)).count() == 0
