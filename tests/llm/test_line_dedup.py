import re

from domicile.llm.line_dedup import drop_boilerplate
from domicile.llm.queries import texts_without_boilerplate
from domicile.llm.url_filter import url_host
from tests.llm.corpora import (
    assert_agrees_with_sql,
    documents,
    make_edge_case_rows,
    save,
)
from tests.support import make_df


def kept(df):
    return [row.kept_text for row in df.orderBy("doc_id").collect()]


def test_boilerplate_is_detected_by_document_frequency_per_site(any_spark):
    rows = [
        (0, "menu\nhalf\n\nown\nown\nown", "a"),
        (1, " menu\r\nhalf\n", "a"),
        (2, "menu\n\nmenu\nMenu", "a"),
        (3, None, "a"),
        (4, "menu\nfooter", "b"),
        (5, "footer", "b"),
        (6, "menu", "lonely"),
        (7, "menu", None),
        (8, "menu", None),
    ]
    result = drop_boilerplate(documents(any_spark, rows), max_ratio=0.5, min_pages=2)
    expected_site_a = ["half\n\nown\nown\nown", "half\n", "\nMenu", ""]
    assert kept(result) == [*expected_site_a, "menu", "", "menu", "menu", "menu"]
    assert result.where("doc_id = 2").select("n_lines", "n_dropped_lines").first() == (
        4,
        2,
    )


def test_ratio_threshold_applies_to_repeated_lines_regardless_of_site_size(spark):
    sites = {
        "one": (1, 1),
        "two": (2, 2),
        "four": (4, 4),
        "fifty": (50, 2),
        "hundred": (100, 2),
    }
    pages = [
        (f"menu\nown {n}" if n < num_menu_pages else f"own {n}", site)
        for site, (num_pages, num_menu_pages) in sites.items()
        for n in range(num_pages)
    ]
    result = drop_boilerplate(
        documents(spark, [(n, *page) for n, page in enumerate(pages)])
    )
    dropped_by_site = dict(result.groupBy("source").sum("n_dropped_lines").collect())
    assert dropped_by_site == {"one": 0, "two": 2, "four": 4, "fifty": 2, "hundred": 0}
    assert all("own" in text for text in kept(result))


def test_removes_menu_but_keeps_body_of_duplicate_pages_on_small_site(
    any_spark, tmp_path
):
    pages = [("menu\nthe same story", "a")] * 2 + [("menu\nthe same story\nps", "a")]
    pages += [("menu\nanother story", "a"), *((f"own {n}", "a") for n in range(6))]
    pages += [("the same story", "b")] * 2 + [
        (f"a very long menu\n{n}", "c") for n in range(3)
    ]
    docs_df = documents(any_spark, [(n, *page) for n, page in enumerate(pages)])
    assert kept(drop_boilerplate(docs_df)) == [
        text.split("menu\n")[-1] for text, _ in pages
    ]
    assert_agrees_with_sql(
        any_spark, texts_without_boilerplate, save(docs_df, tmp_path)
    )


def test_pages_can_be_grouped_by_url_host(spark):
    urls = ["http://A.test/1", "https://a.test/2?x", "http://b.test/"]
    rows = [(n, url, f"header\nbody {n}") for n, url in enumerate(urls)]
    pages_df = make_df(spark, "doc_id long, url string, text string", rows)
    result = drop_boilerplate(pages_df, url_host("url"), min_pages=2)
    assert kept(result) == ["body 0", "body 1", "header\nbody 2"]


def test_handles_long_pages_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(30_000))
    result = drop_boilerplate(
        documents(spark, [f"{boilerplate}\nown {n}" for n in range(5)])
    )
    assert kept(result) == [f"own {n}" for n in range(5)]


def test_query_plan_has_no_python_udfs(spark, sample_dir, capsys):
    texts_without_boilerplate(spark, sample_dir).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_query_matches_reference_sql(any_spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        save(documents(any_spark, make_edge_case_rows() * 3), tmp_path),
    ):
        assert_agrees_with_sql(any_spark, texts_without_boilerplate, data_dir)
