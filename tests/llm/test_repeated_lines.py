"""Tests for repeated line removal against hand-computed results and the reference SQL."""

from casemart.llm.queries import repeated_line_removal
from casemart.llm.repeated_lines import drop_repeated_lines
from casemart.llm.sql import REPEATED_LINE_REMOVAL
from tests.llm.support import documents, run_duckdb_query, with_conflicting_columns
from tests.support.comparing import assert_same_rows
from tests.support.rows import bag, collect_as_dict, to_multiset


def test_matches_hand_computed_results(spark, either_size):
    cases = [
        (1, "Menu\nfirst\n \tMENU\r\n\nÉté", "first\n\nÉté", 2),
        (2, "second\nmenu\n\nété\ntwice", "second\n\nété\ntwice", 1),
        (3, "\vmenu\f", "", 1),
        (3, "twice\nmenu\n", "twice\n", 1),
        (3, "twice\nmenu\n", "twice\n", 1),
        (4, "\u00a0menu\nÉTÉ\n", "\u00a0menu\nÉTÉ\n", 0),
        (None, "twice\nmenu", "twice", 1),
        (None, None, None, 0),
        (5, "", "", 0),
    ]
    cases += [(10 + n, f"MENÜ A\n{n}\nmenÜ a", str(n), 2) for n in range(30)]
    input_df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    cleaned_df = drop_repeated_lines(input_df, min_documents=3, counts=True)

    expected = [
        (id_, cleaned, (text or "").count("\n") + 1, n_dropped)
        for id_, text, cleaned, n_dropped in cases
    ]
    assert cleaned_df.columns == [*input_df.columns, "n_lines", "n_dropped"]
    actual = bag(cleaned_df, "doc_id", "text", "n_lines", "n_dropped", "lines")
    assert actual == to_multiset(*((*row, "lines") for row in expected))


def test_keeps_lines_below_min_length(spark):
    input_df = documents(spark, [(1, "ab\nabc"), (2, " ab \nabc")])
    assert set(bag(drop_repeated_lines(input_df, 2, min_length=3), "text")) == {
        ("ab",),
        (" ab ",),
    }


def test_document_with_many_lines(spark):
    long_text = "\n".join(f"line {n}\nad" for n in range(100_000))
    cleaned_df = drop_repeated_lines(documents(spark, [(1, long_text), (2, "ad")]), 2)
    assert collect_as_dict(cleaned_df, "doc_id", "text") == {
        1: long_text.replace("\nad", ""),
        2: "",
    }


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dirs):
    actual = repeated_line_removal(spark, data_dirs["medium"]).toArrow()
    expected = run_duckdb_query(data_dirs["medium"], REPEATED_LINE_REMOVAL)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert sum(actual["n_dropped"].to_pylist()) > 0
    assert_same_rows(actual, expected)
