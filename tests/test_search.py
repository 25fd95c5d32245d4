import math

import pytest

from pyspark.sql import functions as F

from reelhouse.functions import word_tokens
from reelhouse.plans import search as S
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(S.search_film_text(spark, folder), folder, S.SEARCH_FILM_TEXT_SQL)


def test_term_found_twice_in_one_of_two_documents(spark):
    docs = spark.createDataFrame([(1, "harbor and HARBOR"), (2, "nothing here")], "doc_id long, text string")
    rows = S.search(docs, S.query_terms(spark, "Harbor harbor")).collect()
    assert len(rows) == 1
    assert rows[0].film_id == 1 and rows[0].rank == 1
    assert math.isclose(rows[0].score, 2 * math.log(2))


def test_tokens_are_unicode_letters_and_digits(spark):
    # Made-up text for the tokenizer.
    docs = spark.createDataFrame([(1, "Ärger-Über 42x, café"), (2, "cafe")], "doc_id long, text string")
    rows = S.search(docs, S.query_terms(spark, "ÄRGER café 42x")).collect()
    assert [r.film_id for r in rows] == [1]


def test_tokens_are_cut_before_lower_casing(spark):
    row = spark.range(1).select(word_tokens(F.lit("İstanbul, 2nd")).alias("t")).first()
    assert row.t == ["i̇stanbul", "2nd"]
