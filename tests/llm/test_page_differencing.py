"""Tests for main text extraction by page differencing. All pages and URLs are synthetic."""

import random
from functools import cache

import pytest
from pyspark.sql.functions import spark_partition_id

from keepsight.core.runtime import create_local_dataframe
from keepsight.llm import page_partners
from keepsight.llm.alignment import find_lcs_indices
from keepsight.llm.html_lines import FURNITURE, PROSE, UNMARKED, extract_lines
from keepsight.llm.page_differencing import extract_main_text
from tests.llm.corpus import prose, canonicalize_rows, with_conflicting_columns
from tests.support import plan_of


def make_pages_df(spark, rows):
    return create_local_dataframe(spark, rows, "page_id long, url string, html string")


def make_article_paragraphs(seed):
    return [prose((seed, index), 25) for index in range(3)]


def make_non_semantic_page(section, blocks):
    """Build a page without semantic markup, so its article can only be extracted by differencing."""
    lines = [
        "Home",
        f"All about {section}",
        *blocks[:1],
        "Buy now",
        *blocks[1:],
        "Home",
        "All rights reserved",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_alignment_is_longest_common_subsequence():
    @cache
    def lcs_length(left, right):
        if not (left and right):
            return 0
        if left[0] == right[0]:
            return 1 + lcs_length(left[1:], right[1:])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]))

    rng = random.Random(0)
    for _ in range(300):
        left, right = (
            "".join(rng.choices(letters, k=rng.randrange(14)))
            for letters in ("abcx", "abcy")
        )
        indices, right_iter = find_lcs_indices(left, right), iter(right)
        assert indices == sorted(set(indices)) and len(indices) == lcs_length(
            left, right
        )
        assert all(left[index] in right_iter for index in indices)


def test_long_pages_are_fully_aligned():
    lines = [
        "rule" if number % 10 == 5 else f"line {number}" for number in range(30_000)
    ]
    assert find_lcs_indices(lines, [*lines[1:], lines[0]]) == list(range(1, len(lines)))


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p> a\n <b>b</b>c<br>d&nbsp;&amp;lt; &#233;&#x41; <p>e",
            ["a bc d &lt; éA", "e"],
        ),
        (
            '<title>t</title><style>p{}</style><script>a="</p>"</script>x<!-- <p>y --><div hidden>z</div>',
            ["x"],
        ),
        (
            "<p><b>open<br><p>next</i></div><ul><li>1<li>2</ul>tail",
            ["open", "next", "1", "2", "tail"],
        ),
        (
            "<table><tr><td>1 < 2<td><a title='>'>link</a></table><![bogus]>end",
            ["1 < 2", "link", "end"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("cut off" + "<a " * 30_000, ["cut off"]),
        ("cut off" + "<!-- >" * 30_000, ["cut off"]),
        (f"&#{'9' * 5000}; R&D", ["\N{REPLACEMENT CHARACTER} R&D"]),
    ],
    ids=[
        "inline",
        "unseen",
        "unclosed",
        "stray",
        "nested",
        "open tag",
        "open comment",
        "references",
    ],
)
def test_extracts_one_normalized_line_per_block(html, lines):
    assert extract_lines(html)[0] == lines


def test_labels_prose_and_boilerplate_from_markup():
    html = """<body class="nav-open"><header>f</header><div class="has-sidebar download">u</div>
        <article><header><h1>p</h1></header><p>p<div class="ad">f</div><div>u</div>
        <section id="comments"><article><p>f</article></section></article><form><label>f</label></form>"""
    lines, labels = extract_lines(html)
    assert lines == list("fuppfuff")
    assert labels == [
        {"u": UNMARKED, "p": PROSE, "f": FURNITURE}[line] for line in lines
    ]


def test_large_host_is_split_across_partitions_without_changing_partners(spark):
    sections = ["news", "shop", "wiki"] * 20
    rows = [
        (
            n,
            f"https://Big.example/{name}/{n}",
            make_non_semantic_page(name, make_article_paragraphs(n)),
        )
        for n, name in enumerate(sections)
    ]
    baseline_df, partitioned_df = (
        extract_main_text(make_pages_df(spark, rows), ranges=ranges)
        for ranges in (1, 25)
    )
    actual = partitioned_df.withColumn("task", spark_partition_id()).collect()

    assert canonicalize_rows(row[:-1] for row in actual) == canonicalize_rows(
        baseline_df.collect()
    )
    assert (
        len({row.task for row in actual}) == 25
        and plan_of(partitioned_df).count("Exchange") == 1
    )
    for row in actual:
        assert row.text == "\n\n".join(make_article_paragraphs(row.page_id))
        assert (sections[row.partner_id], row.n_shared_lines) == (
            sections[row.page_id],
            5,
        )


def test_handles_duplicates_multiple_hosts_and_edge_case_rows(spark):
    page_template = "<nav>Menu</nav><article><p>{}<p>A quotation</p><div>Share this</div></article><aside>{}</aside>"
    long_article = [f"line {number}" for number in range(20_000)]
    cases = [
        (
            1,
            "http://a.example/post/1",
            make_non_semantic_page("a", make_article_paragraphs(1)),
            make_article_paragraphs(1),
        ),
        (
            2,
            "http://a.example/post/1?ref=feed",
            make_non_semantic_page("a", make_article_paragraphs(1)),
            make_article_paragraphs(1),
        ),
        (
            3,
            "https://a.example/post/1#top",
            make_non_semantic_page("a", [*make_article_paragraphs(1), "Update"]),
            [*make_article_paragraphs(1), "Update"],
        ),
        (
            4,
            "http://a.example/post/2",
            make_non_semantic_page("a", long_article),
            long_article,
        ),
        (5, "http://a.example/post/3", None, []),
        (6, "http://a.example/post/4", "", []),
        (
            7,
            "http://b.example/1",
            page_template.format("Own text of the first page", 1),
            None,
        ),
        (
            7,
            "http://b.example/1",
            page_template.format("Own text of the first page", 1),
            None,
        ),
        (
            None,
            "http://b.example/2",
            page_template.format("Own text of the other page", 2),
            None,
        ),
        (8, "http://lonely.example/", "<div>Home</div><footer>End</footer>", ["Home"]),
        (9, None, "<div>Home</div><div>First page</div>", ["Home", "First page"]),
        (10, None, "<div>Home</div><div>Other page</div>", ["Home", "Other page"]),
        (None, "not \0 an address \U0001f680", "plain", ["plain"]),
        (None, None, None, []),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, [case[:3] for case in cases])),
        ranges=4,
    )
    expected = [
        (
            page_id,
            url,
            "\n\n".join(
                [html.split("<p>")[1], "A quotation"] if blocks is None else blocks
            ),
        )
        for page_id, url, html, blocks in cases
    ]
    assert canonicalize_rows(
        row[:3] for row in result_df.collect()
    ) == canonicalize_rows(expected)


def test_finds_partner_across_runs_of_duplicate_near_duplicate_and_unrelated_pages(
    spark,
):
    runs = {
        "copies": [make_article_paragraphs(1)] * 20,
        "stamped": [
            [*make_article_paragraphs(1), f"Fetched at 10:{n:02}"] for n in range(20)
        ],
        "restamped": [
            [*make_article_paragraphs(1), f"Edition {n}", f"Edition {n + 1}"]
            for n in range(20)
        ],
    }
    pages_by_host = {
        host: [
            (make_non_semantic_page("a", blocks), blocks)
            for blocks in (make_article_paragraphs(0), *run, make_article_paragraphs(2))
        ]
        for host, run in runs.items()
    }
    first, *_, last = pages_by_host["copies"]
    pages_by_host["apart"] = [
        first,
        *((f"Notice {n}", [f"Notice {n}"]) for n in range(20)),
        last,
    ]
    cases = [
        (f"http://{host}.example/{n:02}", *page)
        for host, pages in pages_by_host.items()
        for n, page in enumerate(pages)
    ]

    actual = extract_main_text(
        make_pages_df(spark, [(n, *case[:2]) for n, case in enumerate(cases)]), ranges=9
    ).collect()
    assert {row.url: row.text for row in actual} == {
        url: "\n\n".join(blocks) for url, _, blocks in cases
    }


def test_selects_optimal_partner_within_host(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(page_partners, "_BLOCK_PAGES", 7)
    rng = random.Random(0)
    line_pool = [letter * rng.choice([2, 5, 90]) for letter in "abcdefghijklmn"]
    texts = [
        rng.choices(line_pool, k=rng.randrange(5)) + [f"own {n}"] * rng.randrange(2)
        for n in range(200)
    ]
    rows = [
        (n, f"http://{n % 4}.example/{n}", "<div>".join(lines))
        for n, lines in enumerate(texts)
    ]

    actual = extract_main_text(make_pages_df(spark, rows), ranges=9).collect()
    assert len(actual) == len(rows)
    for row in actual:
        page_lines = texts[row.page_id]
        total_chars = sum(map(len, page_lines))
        shared_chars = {
            n: sum(len(line) for line in page_lines if line in texts[n])
            for n in range(row.page_id % 4, len(rows), 4)
        }
        excess = {
            n: max(2 * size - total_chars, 0)
            for n, size in shared_chars.items()
            if 0 < size < total_chars
        }
        assert (
            excess[row.partner_id] == min(excess.values())
            if excess
            else row.partner_id is None
        )


def test_handles_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
