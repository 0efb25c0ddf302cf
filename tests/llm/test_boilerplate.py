from gaugehouse.llm.boilerplate import strip_boilerplate
from gaugehouse.llm.queries import texts_without_boilerplate
from gaugehouse.llm.queries_sql import TEXTS_WITHOUT_BOILERPLATE
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    generate_text,
    rows_of,
    with_conflicting_columns,
)


def test_matches_reference_sql_without_python_udfs(spark, fleet):
    stripped = texts_without_boilerplate(spark, fleet)
    assert_matches_sql(stripped, TEXTS_WITHOUT_BOILERPLATE, fleet)
    assert (
        "Python" not in get_executed_plan(stripped)
        and not stripped.filter("n_removed_lines > 0").isEmpty()
    )


def test_removes_line_only_when_page_ratio_exceeds_threshold(spark):
    def make_pages(source: str | None, num_pages: int, num_footers: int) -> list[dict]:
        return [
            {
                "source": source,
                "text": f"{source} {page}" + "\nfooter" * (page < num_footers),
            }
            for page in range(num_pages)
        ]

    rows = [
        *make_pages("above", 7, 4),
        *make_pages("at", 8, 4),
        *make_pages("tiny", 2, 2),
        *make_pages(None, 3, 3),
    ]
    rows += [
        {"source": "one page", "text": "footer\n" * 9},
        *make_pages("one page", 2, 0),
    ]
    stripped = rows_of(strip_boilerplate(make_documents_df(spark, rows), max_ratio=0.5))
    assert {row["source"] for row in stripped if "footer" in row["text"]} == {
        "at",
        "tiny",
        "one page",
    }
    assert [row["text"].split("\n")[0] for row in stripped] == [
        row["text"].split("\n")[0] for row in rows
    ]


def test_preserves_edge_case_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    content_lines = [generate_text(seed, 10) for seed in range(20_000)]
    duplicate = {"doc_id": None, "text": "menu"}
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                None,
                "",
                " menu\r\n\nown\nmenu",
                "\nmenu\n".join(content_lines),
                duplicate,
                duplicate,
            ],
        )
    )
    stripped = strip_boilerplate(docs, count_as="n_removed")
    assert stripped.columns == [*docs.columns, "n_removed"]
    expected = [
        (None, 0),
        ("", 0),
        ("\nown", 2),
        ("\n".join(content_lines), len(content_lines) - 1),
        ("", 1),
        ("", 1),
    ]
    assert [(row["text"], row["n_removed"]) for row in rows_of(stripped)] == expected
    assert strip_boilerplate(make_documents_df(spark, [])).isEmpty()


def test_handles_pages_with_many_boilerplate_lines(spark):
    texts = [
        "\n".join(f"shared {line}\nown {page} {line}" for line in range(50_001))
        for page in range(3)
    ]
    expected = ["\n".join(text.split("\n")[1::2]) for text in texts]
    assert [
        row["text"]
        for row in rows_of(strip_boilerplate(make_documents_df(spark, texts)))
    ] == expected
