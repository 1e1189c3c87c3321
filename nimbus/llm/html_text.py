"""Main text of web pages by wrapper induction.

Pages of one host are made from a few templates. The host's most common page
shape serves as its wrapper; every page's tree of elements is matched with it,
node by node. A node whose text hardly changes while the pages do belongs to
the template; one whose text varies is a slot, and its text is content. Menus,
notices, forms, reader comments and the like are also told by their markup, as
a host may show too few pages to tell them by.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.html_outline import match_shapes, read_page
from nimbus.llm.tables import RunTables

# A node is template if, on this many different pages or more, at most this share of its texts differ.
LEAST_PAGES, TEMPLATE_SHARE = 20, 0.25
# Results are handed back in batches of about this many characters.
BATCH_CHARS = 4 << 20


def _hash(texts: list[str]) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _outline(batches):
    """Each page's host, shape and content, with a hash of the text in every node."""
    for batch in batches:
        rows = {"host": [], "shape": [], "content": [], "nodes": [], "texts": []}
        for host, text in zip(*[c.to_pylist() for c in batch.columns]):
            page, parts = read_page(text or ""), {}
            for node, block, _ in page.blocks:
                parts.setdefault(node, []).append(block)
            rows["host"].append(host)
            rows["shape"].append(page.shape)
            rows["content"].append(_hash([block for _, block, around in page.blocks if not around]))
            rows["nodes"].append(list(parts))
            rows["texts"].append([_hash(p) for p in parts.values()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["host"], pa.string()), pa.array(rows["shape"], pa.string()), pa.array(rows["content"], pa.int64()),
             pa.array(rows["nodes"], pa.list_(pa.int32())), pa.array(rows["texts"], pa.list_(pa.int64()))], list(rows))


def _matched(batches):
    """The text hashes of every page under the numbers of its host's wrapper."""
    for batch in batches:
        out = []
        for host, shape, content, nodes, texts, wrapper in zip(*[c.to_pylist() for c in batch.columns]):
            place = match_shapes(shape, wrapper)
            out += [(host, place[node], text, content) for node, text in zip(nodes, texts) if node in place]
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                                         ["host", "node", "text", "content"])


def induce_wrappers(pages: DataFrame, host: Column, html_col: str = "html") -> DataFrame:
    """One row for each host: ``host``, ``wrapper`` (its most common page shape)
    and ``template``, the wrapper's nodes that are the same from page to page.

    All pages count, and only hashes of their texts are shuffled. Pages without
    a host are no host's pages.
    """
    tables = RunTables(pages.sparkSession, "wrappers")
    outlines = tables.write(pages.select(host.alias("host"), F.col(html_col).alias("html")).where("host is not null").mapInArrow(
        _outline, "host string, shape string, content bigint, nodes array<int>, texts array<bigint>"), "outlines")
    usual = F.struct("pages", -F.length("shape"), "shape")
    wrappers = tables.write(outlines.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("pages"))
                            .groupBy("host").agg(F.max_by("shape", usual).alias("wrapper")), "shapes")
    seen = (outlines.join(wrappers, "host").select("host", "shape", "content", "nodes", "texts", "wrapper")
            .mapInArrow(_matched, "host string, node int, text bigint, content bigint"))
    still = (seen.groupBy("host", "node").agg(F.approx_count_distinct("text").alias("texts"), F.approx_count_distinct("content").alias("pages"))
             .where((F.col("pages") >= LEAST_PAGES) & (F.col("texts") <= TEMPLATE_SHARE * F.col("pages")))
             .groupBy("host").agg(F.sort_array(F.collect_list("node")).alias("template")))
    found = tables.write(wrappers.join(still, "host", "left"), "wrappers")
    tables.drop(outlines, wrappers)
    return found


def _extract(batches):
    for batch in batches:
        kept, texts, first, size = batch.select(["id", "url"]), [], 0, 0
        for row in range(batch.num_rows):
            text, wrapper, template = (batch.column(k)[row].as_py() for k in (2, 3, 4))
            page = read_page(text or "")
            fixed = set(template or ())
            same = {node for node, there in match_shapes(page.shape, wrapper).items() if there in fixed} if fixed else fixed
            texts.append("\n".join(block for node, block, around in page.blocks if not around and node not in same))
            size += len(texts[-1])
            if size > BATCH_CHARS or row == batch.num_rows - 1:
                yield pa.RecordBatch.from_arrays([*kept.slice(first, len(texts)).columns, pa.array(texts, pa.string())], ["id", "url", "text"])
                texts, first, size = [], row + 1, 0


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and ``text``, the main text, of every page.

    A text has one line for each block (heading, paragraph, list item) of the
    article, in page order, with character references decoded and white space
    turned into single spaces. Whole pages are read.

    A null or empty page, or one without an article, gives an empty text. Pages
    without a readable address belong to no host and are judged by their markup
    alone. Repeated rows are kept and give equal texts; copies of one page do
    not make its text part of the template. An empty table gives no rows. Other
    columns are not read.
    """
    host = F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST")))
    kinds = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]
    # The rules have one row for each host; Spark broadcasts them if their files are small.
    judged = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
              .join(induce_wrappers(pages, host, html_col), "host", "left"))
    return (judged.select("id", "url", "html", "wrapper", "template")
            .mapInArrow(_extract, f"id {kinds[0]}, url {kinds[1]}, text string").toDF(id_col, url_col, "text"))
