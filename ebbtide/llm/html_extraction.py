"""Extract article text from web pages using templates inferred per host and layout.

Token occurrence vectors are never materialized. Each is represented by a sum of per-page hashes,
which Spark computes as an ordinary aggregate, so skew towards one host is not a problem. Each task
receives one layout's frequent paths and the texts that always occur with them, so its input scales
with template size rather than page count. Pages are not shuffled as long as the templates are
small enough to broadcast.

Duplicate articles would make their text look like part of the template. A draft template is
therefore inferred from all pages and used only for deduplication, and the final template is
inferred from one page per article.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.corpus import text_bytes
from ebbtide.llm.html_blocks import parse_page
from ebbtide.llm.html_template import (
    HostTemplate,
    Token,
    combine_templates,
    infer_template,
    extract_article,
    fingerprint_article,
    compute_layout_signature,
    extract_page_tokens,
    find_recurring_text_slots,
)
from ebbtide.llm.ragged import lengths_to_offsets
from ebbtide.llm.texts import Texts
from ebbtide.operators.frames import broadcast_if_small
from ebbtide.session import checkpoint

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_TOKEN_KEY_COLUMNS = ("token", "parent", "tag", "depth")
_TOKEN_SUM_COLUMNS = ("place", "occurrences", "blocks", "chars", "link_chars")
_PAGE_SCHEMA = """
    host string, page long, layout long, body long, headline long,
    tokens array<struct<
        token long, parent long, tag string, depth long,
        place long, occurrences long, blocks long, chars long, link_chars long
    >>
"""
_TEMPLATE_SCHEMA = """
    host string, layout long, pages long, article long,
    skipped array<long>, classes array<array<long>>, paths array<long>, rotating array<long>
"""
_GROUP_KEYS = ("host", "layout")
# Sentinel for all layouts of a host; real layout signatures are never negative.
_SHARED_LAYOUT_ID = -1


def infer_templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """Return ``host``, ``layout`` and a JSON ``template`` for each layout with enough articles.

    A token is frequent if it occurs in at least ``min_pages`` distinct articles, regardless of host
    size; a text token must also occur under more than one headline. Layout -1 holds the tokens
    shared by multiple layouts of a host and uses the article path of the most common layout.
    """
    page_hash = F.xxhash64("page_id", "url").alias("page")
    host_pages = (
        _with_host(pages).filter("host != ''").select("host", page_hash, "html")
    )
    drafts = checkpoint(
        _infer_templates_from_tokens(
            host_pages.mapInArrow(_tokenize_pages, _PAGE_SCHEMA), min_pages
        )
    )
    unique_articles = (
        _join_templates(host_pages, drafts)
        .mapInArrow(_tokenize_articles, _PAGE_SCHEMA)
        .groupBy(*_GROUP_KEYS, "body")
        .agg(F.min(F.struct("page", "headline", "tokens")).alias("first"))
        .select(*_GROUP_KEYS, "first.*")
    )
    return _infer_templates_from_tokens(unique_articles, min_pages)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each page.

    Removes static and recurring template text, menus, repeated records such as comments, and
    elements marked up as navigation, ads or similar boilerplate. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are joined by two line feeds.
    Templates are inferred from ``pages`` unless ``templates`` is provided.

    If a layout has too few pages, content shared with the rest of the host is removed. If a page
    has no usable URL or its host has too few pages, extraction uses only the page's own structure.
    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis.

    Every input row is returned regardless of its id, including duplicates.
    Other columns are ignored, and empty input yields an empty result.
    """
    if templates is None:
        templates = checkpoint(infer_templates(pages))
    return (
        _join_templates(_with_host(pages), templates)
        .mapInArrow(_extract_article_batches, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _infer_templates_from_tokens(
    tokenized_pages: DataFrame, min_pages: int
) -> DataFrame:
    """Infer templates from tokenized pages, in the output format of ``infer_templates``."""
    tokens = checkpoint(
        tokenized_pages.selectExpr(
            "host", "layout AS own_layout", "page", "headline", "inline(tokens)"
        )
        .withColumn(
            "layout", F.explode(F.array("own_layout", F.lit(_SHARED_LAYOUT_ID)))
        )
        .groupBy(*_GROUP_KEYS, *_TOKEN_KEY_COLUMNS)
        .agg(
            *[F.sum(name).alias(name) for name in _TOKEN_SUM_COLUMNS],
            F.count("*").alias("pages"),
            F.sum(F.hash("page", "occurrences")).alias("vector"),
            (F.min("own_layout") != F.max("own_layout")).alias("is_shared"),
            (F.min("headline") != F.max("headline")).alias("spans_headlines"),
        )
        .filter(F.col("pages") >= min_pages)
        .filter((F.col("layout") != _SHARED_LAYOUT_ID) | F.col("is_shared"))
        .filter("tag != '' OR spans_headlines")
        .drop("is_shared", "spans_headlines")
    )
    paths = tokens.filter("tag != ''")
    texts = tokens.filter("tag = ''")
    recurring_chars = texts.groupBy(*_GROUP_KEYS, F.col("parent").alias("token")).agg(
        F.sum("chars").alias("recurring_chars")
    )
    # A text can only be in an equivalence class if it occurs on every page that has its path.
    path_support = paths.select(*_GROUP_KEYS, F.col("token").alias("parent"), "pages")
    static_texts = texts.join(
        path_support, [*_GROUP_KEYS, "parent", "pages"], "left_semi"
    )
    inferred = checkpoint(
        paths.join(recurring_chars, [*_GROUP_KEYS, "token"], "left")
        .unionByName(static_texts, allowMissingColumns=True)
        .fillna(0, ["recurring_chars"])
        .groupBy(*_GROUP_KEYS)
        .applyInArrow(_infer_group_template, _TEMPLATE_SCHEMA)
    )
    ad_tokens = (
        inferred.select(*_GROUP_KEYS, F.explode("rotating").alias("parent"))
        .join(texts, [*_GROUP_KEYS, "parent"])
        .groupBy(*_GROUP_KEYS)
        .agg(F.sort_array(F.collect_list("token")).alias("adverts"))
    )
    is_shared = F.col("layout") == _SHARED_LAYOUT_ID
    most_common_layout = F.max(F.when(~is_shared, F.struct("pages", "article")))
    default_path = most_common_layout.over(Window.partitionBy("host"))["article"]
    template_json = F.to_json(F.struct(*HostTemplate._fields)).alias("template")
    templates = inferred.withColumn(
        "article", F.coalesce(F.when(is_shared, default_path), "article")
    )
    return templates.join(ad_tokens, list(_GROUP_KEYS), "left").select(
        *_GROUP_KEYS, template_json
    )


def _join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each page to its layout template (``own``) and host-wide template (``shared``).

    Pages are parsed here only if their host has multiple layout templates. The rest are assigned
    the host's only layout with a template, which ``_pair_pages_with_templates`` verifies later.
    """
    n_layouts = F.count_if(F.col("layout") != _SHARED_LAYOUT_ID)
    hosts = templates.groupBy("host").agg(
        F.max("layout").alias("layout"), (n_layouts > 1).alias("has_choice")
    )
    pages = pages.join(broadcast_if_small(checkpoint(hosts)), "host", "left")
    templates = broadcast_if_small(templates)
    shared_templates = templates.filter(
        F.col("layout") == _SHARED_LAYOUT_ID
    ).selectExpr("host", "template AS shared")
    return (
        pages.mapInArrow(_choose_layout, pages.schema)
        .join(templates.withColumnRenamed("template", "own"), list(_GROUP_KEYS), "left")
        .join(shared_templates, "host", "left")
    )


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)).alias("host"),
        text_bytes("html").alias("html"),
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[list]]]:
    """Split batches into chunks of bounded size and yield each chunk with its parsed pages."""
    for batch in batches:
        for row_slice, _ in Texts.of(batch["html"]).chunks():
            raw_pages = batch["html"][row_slice].to_pylist()
            yield batch[row_slice], (
                parse_page(html.decode(errors="replace")) for html in raw_pages
            )


def _choose_layout(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        layouts = batch["layout"].to_pylist()
        for row_index, has_multiple_layouts in enumerate(
            batch["has_choice"].to_pylist()
        ):
            if has_multiple_layouts:
                html = batch["html"][row_index].as_py()
                layouts[row_index] = compute_layout_signature(
                    parse_page(html.decode(errors="replace"))
                )
        column_index = batch.schema.get_field_index("layout")
        yield batch.set_column(column_index, "layout", pa.array(layouts, pa.int64()))


def _tokenize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize pages, treating each page as a distinct article."""
    for batch, pages in _parse_batches(batches):
        page_hashes = batch["page"].to_pylist()
        yield _build_page_batch(batch, zip(pages, page_hashes, page_hashes))


def _tokenize_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, pages in _parse_batches(batches):
        fingerprinted = (
            (nodes, *fingerprint_article(nodes, draft))
            for nodes, draft in _pair_pages_with_templates(batch, pages)
        )
        yield _build_page_batch(batch, fingerprinted)


def _build_page_batch(
    batch: pa.RecordBatch, pages: Iterator[tuple[list, int, int]]
) -> pa.RecordBatch:
    *keys, page_tokens = zip(
        *(
            (compute_layout_signature(nodes), *hashes, extract_page_tokens(nodes))
            for nodes, *hashes in pages
        )
    )
    names = _TOKEN_KEY_COLUMNS + _TOKEN_SUM_COLUMNS
    fields = [
        pa.array([getattr(token, name) for page in page_tokens for token in page])
        for name in names
    ]
    offsets = pa.array(lengths_to_offsets(list(map(len, page_tokens))), pa.int32())
    tokens = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, names)
    )
    return pa.record_batch(
        [batch["host"], batch["page"], *map(pa.array, keys), tokens],
        ["host", "page", "layout", "body", "headline", "tokens"],
    )


def _infer_group_template(tokens: pa.Table) -> pa.Table:
    frequent_tokens = [
        Token(**row) for row in tokens.drop_columns(list(_GROUP_KEYS)).to_pylist()
    ]
    template = infer_template(frequent_tokens)
    hash_list_type = pa.list_(pa.int64())
    return pa.table(
        {
            **{name: tokens[name][:1] for name in _GROUP_KEYS},
            "pages": [max(token.pages for token in frequent_tokens)],
            "article": [template.article],
            "skipped": pa.array([template.skipped], hash_list_type),
            "classes": pa.array([template.classes], pa.list_(hash_list_type)),
            "paths": pa.array([template.paths], hash_list_type),
            "rotating": pa.array(
                [find_recurring_text_slots(frequent_tokens)], hash_list_type
            ),
        }
    )


def _pair_pages_with_templates(
    batch: pa.RecordBatch, pages: Iterator[list]
) -> Iterator[tuple[list, HostTemplate | None]]:
    """Yield each parsed page with its applicable template, or None if there is none."""

    def parse_template(template_json: str | None) -> HostTemplate | None:
        if template_json is None:
            return None
        template = HostTemplate(**json.loads(template_json))
        return template._replace(adverts=frozenset(template.adverts))

    template_cache = {}
    for nodes, row in zip(pages, batch.select(["layout", "own", "shared"]).to_pylist()):
        serialized = (
            row["own"] if compute_layout_signature(nodes) == row["layout"] else None,
            row["shared"],
        )
        if serialized not in template_cache:
            template_cache[serialized] = combine_templates(
                *map(parse_template, serialized)
            )
        yield nodes, template_cache[serialized]


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, pages in _parse_batches(batches):
        texts = pa.array(
            (
                extract_article(*pair)
                for pair in _pair_pages_with_templates(batch, pages)
            ),
            pa.string(),
        )
        yield batch.select(["page_id", "url"]).append_column("text", texts)
