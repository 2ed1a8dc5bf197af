"""Extract the main text of web pages by inferring each host's template.

The first scan counts tokens. A token's occurrence vector over a host's pages is reduced to an
order-independent hash, so counts are partially aggregated before the shuffle and a very large host
does not cause skew. Equivalence classes are formed by grouping on that hash. All tokens of a class
occur together on a page, so no task has to collect a whole host. The final scan matches each page
against the classes that occur on it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    collect_list,
    expr,
    lower,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tabwarden.llm.batches import split_batches
from tabwarden.llm.documents import text_or_empty
from tabwarden.llm.html_templates import (
    FIXED_TEXT_THRESHOLD,
    PageTemplate,
    flag_aside_nodes,
    select_main_text,
    sum_subtrees,
)
from tabwarden.llm.html_tokens import parse_html_nodes
from tabwarden.operators.joins import lookup_join, small_lookup_join
from tabwarden.runtime import checkpointed

BROADCAST_BYTES = 32 << 20

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"
_SUM_COLUMNS = ("occurrences", "place", "prose", "page_prose")
_TOKEN_COUNT_COLUMNS = ("page", "content", "token", "parent", "is_text", *_SUM_COLUMNS)
# A slot holds rotating boilerplate if recurring texts make up at least _STOCK_SHARE of its prose,
# unless the slot accounts for at least _BODY_SHARE of the prose on its pages.
_STOCK_SHARE, _BODY_SHARE = 0.6, 0.25
# Worker memory overhead per class, excluding its text.
_ENTRY_BYTES = 250
_TEMPLATE_CACHE_SIZE = 64


def infer_templates(pages: DataFrame, min_pages: int = 4) -> DataFrame:
    """Return one row per equivalence class: ``host``, first ``token`` and ``members`` as JSON.

    Elements and fixed texts must appear on at least ``min_pages`` pages, and rotating boilerplate
    on at least two, regardless of how many pages the host has.
    """
    schema = ", ".join(
        ["host string", *(f"{name} bigint" for name in _TOKEN_COUNT_COLUMNS)]
    )
    token_stats = checkpointed(
        _with_host_and_page_hash(pages)
        .filter("host != ''")
        .select("host", "html", "page")
        .mapInArrow(_count_tokens, schema)
        .groupBy("host", "token", "parent", "is_text")
        .agg(
            expr("count(*) AS support"),
            expr("xxhash64(sum(hash(page, occurrences)), min(page)) AS vector"),
            expr("min(content) != max(content) AS varied"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        # Text that recurs only on duplicates of one page is not evidence of a template.
        .filter(f"if(is_text = 1, varied, support >= {max(min_pages, 2)})")
    )
    elements = token_stats.filter("is_text = 0")
    texts = checkpointed(
        _find_template_texts(token_stats.filter("is_text = 1"), elements, min_pages)
    )
    member = struct("place", "token", "support", "weight", "repeating")
    return (
        _with_prose_weights(elements, texts)
        .unionByName(texts, allowMissingColumns=True)
        .groupBy("host", "support", "vector")
        .agg(sort_array(collect_list(member)).alias("members"))
        .selectExpr("host", "members[0].token AS token", "to_json(members) AS members")
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    The text consists of the article's blocks, including the headline, in document order and joined
    by blank lines, with character references decoded and whitespace collapsed. If ``templates`` is
    omitted, it is inferred from the pages. Templates are broadcast if they fit ``broadcast_bytes``.
    Otherwise they are joined on the pages' tokens, which adds a scan and shuffles the pages.

    A page with no template (small host or null URL) is extracted from its own markup alone. Null
    HTML or a page with no article gives an empty string. Long pages are not truncated. Ties between
    slots go to the first. Duplicate rows get the same text. Other columns are ignored. Empty input
    gives empty output.
    """
    templates = checkpointed(infer_templates(pages) if templates is None else templates)
    entry_bytes = octet_length("host") + octet_length("members") + _ENTRY_BYTES
    (total_bytes,), keyed_pages = templates.agg(
        F.sum(entry_bytes)
    ).first(), _with_host_and_page_hash(pages)
    if (total_bytes or 0) > broadcast_bytes:
        matched = lookup_join(
            keyed_pages, _match_page_templates(keyed_pages, templates), ["host", "page"]
        )
        text = arrow_udf(_extract_with_join, "string")("html", "template")
        return matched.select("page_id", "url", text.alias("text"))

    classes_by_host = {}
    for host, token, members in templates.select("host", "token", "members").collect():
        classes_by_host.setdefault(host, {})[token] = members

    @arrow_udf("string")
    def extract_udf(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
        return _extract_with_broadcast(htmls, hosts, classes_by_host)

    return keyed_pages.select(
        "page_id", "url", extract_udf("html", "host").alias("text")
    )


def _with_host_and_page_hash(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    with_host = pages.select(
        "page_id", "url", host.alias("host"), text_or_empty("html").alias("html")
    )
    return with_host.withColumn("page", xxhash64("page_id", "url", "html"))


def _find_template_texts(
    texts: DataFrame, elements: DataFrame, min_pages: int
) -> DataFrame:
    """Return the fixed texts, plus the boilerplate in ``rotating`` slots such as ad containers."""
    slot_keys = ["host", "parent"]
    slots = elements.selectExpr(
        "host",
        "token AS parent",
        "prose AS slot_prose",
        f"greatest({min_pages}, {FIXED_TEXT_THRESHOLD} * support) AS needed",
        f"prose >= {_BODY_SHARE} * page_prose AS in_body",
    )
    # Text that always co-occurs with a body passage, like a reprint's headline, is article content.
    is_reprinted = bool_or(expr("in_body AND support < needed"))
    texts = checkpointed(
        small_lookup_join(texts, slots, slot_keys, "inner")
        .withColumn(
            "reprinted",
            is_reprinted.over(Window.partitionBy("host", "support", "vector")),
        )
        .filter("support >= needed OR NOT reprinted")
    )
    rotating_slots = checkpointed(
        texts.filter("NOT in_body")
        .groupBy(*slot_keys)
        .agg(expr(f"sum(prose) >= {_STOCK_SHARE} * max(slot_prose) AS rotating"))
        .filter("rotating")
    )
    return small_lookup_join(texts, rotating_slots, slot_keys).filter(
        "rotating OR support >= needed"
    )


def _with_prose_weights(elements: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each element's ``weight``: mean prose length per page, excluding template ``texts``."""
    join_keys = ["host", "token"]
    sums = checkpointed(
        texts.groupBy("host", col("parent").alias("token")).agg(
            expr("sum(prose) AS explained"), expr("bool_or(rotating) AS rotating")
        )
    )
    # Pointer jumping: each pass propagates the sums to an ancestor, then doubles the jump distance.
    edges = elements.filter("token != 0").selectExpr(*join_keys, "parent AS above")
    while n_edges := edges.count():
        propagated = small_lookup_join(sums, edges, join_keys, "inner", n_edges)
        propagated = propagated.selectExpr(
            "host", "above AS token", "explained", "false AS rotating"
        )
        sums = checkpointed(
            sums.unionByName(propagated)
            .groupBy(*join_keys)
            .agg(
                expr("sum(explained) AS explained"),
                expr("bool_or(rotating) AS rotating"),
            )
        )
        next_edges = edges.toDF("host", "above", "beyond")
        edges = small_lookup_join(
            edges, next_edges, ["host", "above"], "inner", n_edges
        )
        edges = checkpointed(edges.selectExpr(*join_keys, "beyond AS above"))
    weight = expr("if(rotating, 0, prose - nvl(explained, 0)) / support")
    return small_lookup_join(elements, sums, join_keys).withColumns(
        {"weight": weight, "repeating": expr("occurrences > support")}
    )


def _match_page_templates(keyed_pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Build a JSON ``template`` per ``host`` and ``page`` from classes whose first token is on it."""

    @arrow_udf("array<bigint>")
    def tokens_udf(htmls: pa.Array) -> pa.Array:
        distinct_tokens = [
            list({node.token for node in parse_html_nodes(html.as_py())})
            for html in htmls
        ]
        return pa.array(distinct_tokens, pa.list_(pa.int64()))

    tokenized = checkpointed(
        keyed_pages.select("host", "page", tokens_udf("html").alias("tokens"))
    )
    page_tokens = tokenized.selectExpr("host", "page", "explode(tokens) AS token")
    return (
        lookup_join(page_tokens, templates, ["host", "token"], "inner")
        .groupBy("host", "page")
        .agg(
            expr("concat('[', array_join(collect_set(members), ','), ']') AS template")
        )
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        [("host", pa.string()), *((name, pa.int64()) for name in _TOKEN_COUNT_COLUMNS)]
    )
    for batch in split_batches(batches, "html"):
        rows = [
            (page["host"], page["page"], *counts)
            for page in batch.to_pylist()
            for counts in _count_page_tokens(page["html"])
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _count_page_tokens(html: str) -> Iterator[tuple]:
    """Yield one row per distinct token on a page, with a content hash to detect duplicate pages."""
    nodes = parse_html_nodes(html)
    prose_lengths = [
        0 if is_aside else node.prose
        for node, is_aside in zip(nodes, flag_aside_nodes(nodes))
    ]
    blocks = (node.text for node, length in zip(nodes, prose_lengths) if length)
    content_hash = xxh3_64_intdigest("\n".join(blocks).encode()) >> 40
    first_index = {}
    occurrences = Counter()
    prose = Counter()
    for i, (node, length) in enumerate(zip(nodes, sum_subtrees(nodes, prose_lengths))):
        first_index.setdefault(node.token, i)
        occurrences[node.token] += 1
        prose[node.token] += length
    for token, i in first_index.items():
        parent = nodes[nodes[i].parent].token
        is_text = int(not nodes[i].tag)
        yield content_hash, token, parent, is_text, occurrences[token], i, prose[
            token
        ], prose[0]


def _extract_with_broadcast(
    pages: pa.Array, hosts: pa.Array, classes_by_host: Mapping[str, Mapping[int, str]]
) -> pa.Array:
    parse_template = lru_cache(_TEMPLATE_CACHE_SIZE)(PageTemplate.from_json)
    texts = []
    for html, host in zip(pages, hosts.to_pylist()):
        nodes, host_classes = parse_html_nodes(html.as_py()), classes_by_host.get(
            host, {}
        )
        matched_tokens = sorted(
            {node.token for node in nodes if node.token in host_classes}
        )
        texts.append(
            select_main_text(
                nodes,
                parse_template(f"[{','.join(map(host_classes.get, matched_tokens))}]"),
            )
        )
    return pa.array(texts, pa.string())


def _extract_with_join(pages: pa.Array, templates: pa.Array) -> pa.Array:
    parse_template = lru_cache(_TEMPLATE_CACHE_SIZE)(PageTemplate.from_json)
    pairs = zip(pages, templates)
    texts = [
        select_main_text(
            parse_html_nodes(html.as_py()), parse_template(template.as_py())
        )
        for html, template in pairs
    ]
    return pa.array(texts, pa.string())
