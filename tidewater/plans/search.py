"""Search over the term table of the current documents.

Query-side work (tokenizing the query, matching a wildcard or an edit distance) runs
on the distinct terms of a field, a far smaller table than the per-document term
rows; only the matching terms are joined back to documents.  Query terms are
bounded by the query text, so broadcasting them is safe.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import doc_terms_expr
from tidewater.plans.documents import (DOC_KEY, TEXT_FIELDS, _requests, current_documents,
                                       document_terms)

_REGEX_META = set("\\^$.|+()[]{}")


def query_terms(spark: SparkSession, q: str) -> DataFrame:
    """Distinct terms of a query text, analysed exactly like document text."""
    return (spark.range(1).select(F.explode(F.array_distinct(doc_terms_expr(F.lit(q))))
                                  .alias("term")))


def search_all_fields(terms: DataFrame, q: str) -> DataFrame:
    """Documents with any query term in title, content or author; ``matched`` counts
    the distinct query terms found."""
    qt = F.broadcast(query_terms(terms.sparkSession, q))
    hits = (terms.filter(F.col("field").isin(*TEXT_FIELDS)).join(qt, "term")
                 .select(*DOC_KEY, "term").distinct())
    return hits.groupBy(*DOC_KEY).agg(F.count(F.lit(1)).alias("matched"))


def search_term(terms: DataFrame, field: str, t: str) -> DataFrame:
    """Documents whose ``field`` holds the exact term ``t`` (not analysed)."""
    return (terms.filter((F.col("field") == field) & (F.col("term") == t))
                 .select(*DOC_KEY, "tf"))


def wildcard_regex(pattern: str) -> str:
    """'*' any run, '?' one code point, everything else literal; whole term."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch in _REGEX_META:
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "(?s)^" + "".join(out) + "$"


def search_wildcard(terms: DataFrame, field: str, pattern: str) -> DataFrame:
    """Documents with terms of ``field`` matching a wildcard pattern, and those terms."""
    in_field = terms.filter(F.col("field") == field)
    matching = (in_field.select("term").distinct()
                        .filter(F.col("term").rlike(wildcard_regex(pattern))))
    hits = in_field.join(matching, "term")
    return hits.groupBy(*DOC_KEY).agg(F.array_sort(F.collect_set("term")).alias("terms"))


def search_fuzzy(terms: DataFrame, q: str, field: str = "content", k: int = 2) -> DataFrame:
    """Documents with a term of ``field`` within Levenshtein distance ``k`` of the
    lower-cased query; the closest term (ties by term) and its distance."""
    ql = q.lower()
    in_field = terms.filter(F.col("field") == field)
    near = (in_field.select("term").distinct()
                    .filter(F.abs(F.length("term") - F.lit(len(ql))) <= k)
                    .withColumn("distance", F.levenshtein(F.col("term"), F.lit(ql), k))
                    .filter(F.col("distance") >= 0))
    hits = in_field.join(near, "term")
    best = hits.groupBy(*DOC_KEY).agg(F.min(F.struct("distance", "term")).alias("_b"))
    return best.select(*DOC_KEY, F.col("_b.distance").cast("int").alias("distance"),
                       F.col("_b.term").alias("term"))


def _piece(text, length, i: int, k: int, shift: int = 0):
    """Piece ``i`` of the k + 1 that a term of ``length`` characters is cut into, read
    from ``text`` at its place moved by ``shift``, with the length and ``i``."""
    start, end = (F.floor(length * F.lit(j) / F.lit(k + 1)).cast("int") for j in (i, i + 1))
    return F.struct(length.alias("n"), F.lit(i).alias("i"),
                    text.substr(F.greatest(start + shift, F.lit(0)) + 1, end - start).alias("piece"))


def near_terms(vocabulary: DataFrame, queries: DataFrame, k: int = 2) -> DataFrame:
    """All terms of ``vocabulary`` (term) within ``k`` edits of each of ``queries``
    (query): query, term, distance.

    A term is cut into k + 1 pieces.  ``k`` edits leave one of them as it is, moved by at
    most ``k`` places, so near terms meet in an equi-join on the pieces, whose number
    does not depend on how long a term is.
    """
    pieces = vocabulary.select("term").distinct().withColumn(
        "_p", F.explode(F.array(*[_piece(F.col("term"), F.length("term"), i, k) for i in range(k + 1)])))
    lengths = queries.select("query").distinct().withColumn(
        "_n", F.explode(F.sequence(F.greatest(F.length("query") - k, F.lit(0)), F.length("query") + k)))
    moved = [_piece(F.col("query"), F.col("_n"), i, k, shift) for i in range(k + 1) for shift in range(-k, k + 1)]
    asked = lengths.select("query", F.explode(F.array_distinct(F.array(*moved))).alias("_p"))
    met = asked.join(pieces, "_p").withColumn("distance", F.levenshtein("query", "term", k))
    return met.filter(F.col("distance") >= 0).select("query", "term", "distance").distinct()


def title_spellings(terms: DataFrame, k: int = 2) -> DataFrame:
    """Title terms that no document's content has, with the nearest term that some has.

    Likely misspellings, or names met nowhere else.  One row per title term: the number
    of titles with it; the nearest content term within ``k`` edits, that of most
    documents among equally near ones (ties by term), and its distance, or null.  Terms
    that share no character are never near.
    """
    def used(field):
        return terms.filter(F.col("field") == field).groupBy("term").agg(F.count(F.lit(1)).alias("_docs"))

    content = used("content")
    unknown = used("title").join(content, "term", "left_anti").select(F.col("term").alias("query"), F.col("_docs").alias("titles"))
    shared = F.col("distance") < F.greatest(F.length("query"), F.length("term"))
    nearest = (near_terms(content, unknown, k).filter(shared).join(content, "term").groupBy("query")
               .agg(F.min(F.struct("distance", (-F.col("_docs")).alias("_rare"), "term")).alias("_b")))
    return unknown.join(nearest, "query", "left").select(
        F.col("query").alias("term"), "titles", F.col("_b.term").alias("suggestion"), F.col("_b.distance").alias("distance"))


def search_results(docs: DataFrame, terms: DataFrame, q: str, start: int = 0,
                   size: int = 10) -> DataFrame:
    """One page of hits ranked by matched terms, then doc_id, then index_name, with
    the total hit count and stored fields (a bounded top-k, then a small join)."""
    hits = search_all_fields(terms, q)
    order = [F.desc("matched"), F.asc("doc_id"), F.asc("index_name")]
    page = hits.orderBy(*order).limit(start + size)
    from pyspark.sql import Window

    page = page.withColumn("rank", F.row_number().over(Window.orderBy(*order))) \
        .filter(F.col("rank") > start)
    total = hits.select(F.count(F.lit(1))).scalar()
    stored = docs.select(*DOC_KEY, "title", "author", "views")
    return page.join(stored, DOC_KEY, "left").select(
        F.col("rank").cast("long"), *DOC_KEY, "matched", total.alias("total_hits"),
        "title", "author", "views")


# ------------------------------------------------------------------------------ jobs
# The registered jobs search for the corpus's own most common title terms, so they
# stay meaningful on any document log.


def _terms(spark, root):
    return document_terms(current_documents(_requests(spark, root)))


def _query_terms(spark, root, k: int = 2) -> list[str]:
    """The ``k`` commonest terms of indexed titles (ties by term): a light pass over
    the request log that picks a query the corpus can answer."""
    titles = (_requests(spark, root).filter(F.lower("action") == "index")
              .select(F.explode(doc_terms_expr(F.get_json_object("body", "$.title"))).alias("term")))
    top = (titles.groupBy("term").agg(F.count(F.lit(1)).alias("_n"))
                 .orderBy(F.desc("_n"), F.asc("term")).limit(k))
    return [r.term for r in top.collect()]


def search_all_fields_job(spark, root):
    return search_all_fields(_terms(spark, root), " ".join(_query_terms(spark, root)))


def search_term_job(spark, root):
    return search_term(_terms(spark, root), "content", (_query_terms(spark, root, 1) or [""])[0])


def search_wildcard_job(spark, root):
    """Terms sharing the commonest title term's first two characters."""
    top = (_query_terms(spark, root, 1) or [""])[0]
    return search_wildcard(_terms(spark, root), "content", top[:2] + "*")


def search_fuzzy_job(spark, root):
    """Terms within two edits of the commonest title term with its last character
    dropped."""
    top = (_query_terms(spark, root, 1) or [""])[0]
    return search_fuzzy(_terms(spark, root), top[:-1] if len(top) > 1 else top)


def title_spellings_job(spark, root):
    return title_spellings(_terms(spark, root))


def search_results_job(spark, root):
    docs = current_documents(_requests(spark, root))
    terms = document_terms(docs)
    return search_results(docs, terms, " ".join(_query_terms(spark, root)))
