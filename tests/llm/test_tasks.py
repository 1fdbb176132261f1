import pyarrow.compute as pc
import pytest

from tests.llm.support import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from vitalrisk.llm.tasks import map_texts


def with_lengths(docs, keep_columns):
    return map_texts(
        docs, lambda texts: [pc.utf8_length(texts)], "size int", keep_columns
    )


def test_keeps_columns_with_any_name_and_output_overwrites_on_collision(spark):
    docs = with_conflicting_columns(documents(spark, [(1, "kalo")])).withColumnRenamed(
        "lang", "odd ` name"
    )
    actual = with_lengths(docs, docs.columns).first()
    assert {"_text", "a.b", "size"} <= set(CONFLICTING_COLUMNS)
    assert actual.asDict() == docs.first().asDict() | {"size": 4}


@pytest.mark.parametrize(("keep", "expected"), [([], (0,)), (["text"], (None, 0))])
def test_null_text_is_treated_as_empty_but_stays_null_in_output(spark, keep, expected):
    assert with_lengths(documents(spark, [(1, None)]), keep).collect() == [expected]
