"""Near-duplicate groups by an exact Jaccard join on word shingles.

Two sets of similarity 0.75 or more must share a token among the first quarter
of each, whatever global order the tokens are put in.  Candidates come from an
index on these prefixes under a first order; before the exact comparison they
must also share prefix tokens under further orders.  All orders put the
corpus's frequent shingles last, so that common passages hardly make candidates.

Large groups of near copies would make all their pairs.  So rounds first
compare the documents that share a token with one leader only and merge what is
linked; only documents of different components are compared after that, and a
last round compares every such pair that is left.  There, tokens of many
documents do not make a row per pair: their documents meet in blocks with short
counts of their tokens, which bound what two sets can share.  No link between
components can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.frames import join_counted, saved
from cumulus.llm.graph import components
from cumulus.llm.wordhash import mix, shingle_sets, slices

#: Link when PARTS[1] * intersection >= PARTS[0] * union.
PARTS = (3, 4)
#: Salts of the global token orders; the first is the index's.
ORDERS = [np.uint64(0), np.uint64(0x5851F42D4C957F2D), np.uint64(0x2545F4914F6CDD1D)]
#: How many of the most frequent shingles the orders put last, and from how many documents on.
FREQUENT, FREQUENT_FROM = 1 << 18, 16
#: Most 64-bit document keys sent to every executor.
SENT_ROWS = 2_000_000
#: Sets from which on those that share a token meet in blocks, and the sets of a block.
MANY, BLOCK = 32, 1024
#: A set is described by how many of its tokens fall into each of so many buckets, up to 255.
BUCKETS = 256
#: Shingles looked through at once for repeated ones.
STRETCH = 1 << 21


def _node(tokens: np.ndarray) -> int:
    """A 64-bit name of a token set; equal sets are one node."""
    return int((mix(tokens + np.uint64(len(tokens))).sum(dtype=np.uint64)).astype(np.int64))


def prefix(tokens: np.ndarray, frequent: np.ndarray, order: np.uint64) -> tuple[np.ndarray, int]:
    """The tokens that a set of similarity 3/4 to ``tokens`` must share one of, as one order has them.

    Also returns how many of them come before the frequent ones.
    """
    size = len(tokens) - -(-PARTS[0] * len(tokens) // PARTS[1]) + 1
    late = np.zeros(len(tokens), bool)
    if len(frequent):
        late = frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens
    early = _first(tokens[~late], size, order)
    return np.concatenate([early, _first(tokens[late], size - len(early), order)]), len(early)


def _first(tokens: np.ndarray, size: int, order: np.uint64) -> np.ndarray:
    rank = mix(tokens ^ order)
    if 0 < size < len(tokens):
        near = np.argpartition(rank, size - 1)[:size]
        tokens, rank = tokens[near], rank[near]
    return tokens[np.argsort(rank)[:size]]


def enough(shared: int, n: int, m: int) -> bool:
    """Whether ``shared`` common tokens link sets of ``n`` and ``m`` tokens."""
    return PARTS[1] * shared >= PARTS[0] * (n + m - shared)


def similar(a: np.ndarray, b: np.ndarray, frequent: np.ndarray) -> bool:
    """Whether two sorted sets link: first the prefixes under the further orders, then the whole sets."""
    for order in ORDERS[1:]:
        if not np.isin(prefix(a, frequent, order)[0], prefix(b, frequent, order)[0]).any():
            return False
    both = np.sort(np.concatenate([a, b]))
    return enough(int((both[1:] == both[:-1]).sum()), len(a), len(b))


def _row() -> Column:
    return F.xxhash64("doc_id", "text").alias("row")


def _buckets(tokens: np.ndarray) -> bytes:
    return np.minimum(np.bincount((tokens >> np.uint64(56)).astype(np.int64), minlength=BUCKETS), 255).astype(np.uint8).tobytes()


def token_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, row, node, n, buckets`` of every document: the name, size and description of its set."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [(_node(s), len(s), _buckets(s)) for part in slices(batch.pop("text")) for s in shingle_sets(part)]
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(sets, columns=["node", "n", "buckets"])], axis=1)

    rows = docs.select("doc_id", _row(), "text")
    return rows.mapInPandas(describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row long, node long, n long, buckets binary")


def frequent_tokens(docs: DataFrame) -> np.ndarray:
    """The corpus's most frequent shingles, at most ``FREQUENT``, in order of their hash.

    Every stretch of documents reports the shingles that occur in two or more
    of them.  Which shingles are found only decides how fast the join is.
    """

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = {}, 0

        def report():
            tokens, counts = np.unique(np.concatenate(list(held.values())), return_counts=True)
            return pd.DataFrame({"token": tokens[counts > 1].astype(np.int64), "n": counts[counts > 1]})

        for batch in batches:
            for part in slices(batch["text"]):
                for tokens in shingle_sets(part):
                    held[_node(tokens)] = tokens
                    size += len(tokens)
                    if size >= STRETCH:
                        yield report()
                        held, size = {}, 0
        if held:
            yield report()

    counts = docs.select("text").mapInPandas(repeated, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "token").limit(FREQUENT).select("token").toPandas()
    return np.sort(top["token"].to_numpy(np.int64).astype(np.uint64))


def prefix_index(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The prefix under the first order of every distinct set, for tokens that two or more sets have there.

    ``token, node, n, early, place``: ``place`` is the token's place in the set's
    order, and the first ``early`` places hold tokens that are not frequent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)  # at most FREQUENT values

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()  # copies within a task are left out at once
        for batch in batches:
            for part in slices(batch["text"]):
                tokens, sets = [], []
                for own in shingle_sets(part):
                    node = _node(own)
                    if len(own) and node not in seen:
                        seen.add(node)
                        first, early = prefix(own, shared.value, ORDERS[0])
                        tokens.append(first)
                        sets.append((node, len(own), early))
                if tokens:
                    lengths = [len(t) for t in tokens]
                    rows = pd.DataFrame(np.repeat(np.array(sets, np.int64), lengths, axis=0), columns=["node", "n", "early"])
                    rows["place"] = np.concatenate([np.arange(n) for n in lengths])
                    rows.insert(0, "token", np.concatenate(tokens).astype(np.int64))
                    yield rows

    rows = docs.select("text").mapInPandas(prefixes, "token long, node long, n long, early long, place long")
    # only frequent tokens can have many sets: each of their rows is a part of its own, and all stay
    late = F.col("place") >= F.col("early")
    team = Window.partitionBy("token", F.when(late, F.xxhash64("node")))
    rows = rows.withColumns({"lo": F.min("node").over(team), "hi": F.max("node").over(team)})
    return rows.where(late | (F.col("lo") != F.col("hi"))).drop("lo", "hi").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The pairs ``a, b`` of nodes whose whole sets link."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"]):
                found = [(_node(s), s.tobytes()) for s in shingle_sets(part)]
                yield pd.DataFrame(found, columns=["node", "tokens"])

    pairs = saved(pairs, "candidate_pairs")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = saved(sets.join(nodes, "node").groupBy("node").agg(F.min("row").alias("row")).select("row"), "candidate_rows")
    if wanted.count() <= SENT_ROWS:
        wanted = F.broadcast(wanted)  # else the texts are shuffled to meet them
    texts = docs.select(_row(), "text").join(wanted, "row").dropDuplicates(["row"]).select("text")
    tokens = saved(texts.mapInPandas(hashed, "node long, tokens binary"), "candidate_sets")

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ok = [similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), shared.value) for x, y in zip(batch["x"], batch["y"])]
            yield batch.loc[np.array(ok, bool), ["a", "b"]]

    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    full = pairs.join(tokens.toDF("a", "x"), "a").join(tokens.toDF("b", "y"), "b")
    return full.select("a", "b", "x", "y").mapInPandas(linked, "a long, b long")


def _leader_pairs(own: DataFrame, groups: DataFrame) -> DataFrame:
    """Each token's leader with the sets of other components; pairs with few common tokens can wait."""
    pairs = own.join(groups.select("token", "leader.*"), "token").where("component != leader_component")
    shared = pairs.groupBy("node", "leader").agg(F.count(F.lit(1)).alias("shared"), F.first("n").alias("n"))
    return shared.where("40 * shared >= n").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))


def _all_pairs(own: DataFrame, groups: DataFrame) -> DataFrame:
    """Every pair of sets of different components that can still link.

    Their sizes must be near enough.
    The first token that two sets have in common leaves them enough tokens
    after it, or they do not link.  So a frequent token makes a pair only where
    that holds.  Pairs without such a token are bounded by the number of their
    other common tokens: one set's early part ends first, up to there all common
    tokens are counted, and what comes after are that set's other tokens.
    """
    others = own.select("token", *(F.col(c).alias(f"{c}_2") for c in ("node", "n", "early", "place", "component")))
    late = (F.col("place") >= F.col("early")) | (F.col("place_2") >= F.col("early_2"))
    enough_left = sum(PARTS) * F.least(F.col("n") - F.col("place"), F.col("n_2") - F.col("place_2")) >= PARTS[0] * (F.col("n") + F.col("n_2"))
    # what lies outside a token's largest component meets everything else that has the token, once
    outside = own.join(groups.select("token", "main"), "token").where("component != main")
    met = outside.join(others, "token").where("component != component_2 AND (component_2 = main OR node < node_2)")
    met = met.where(PARTS[1] * F.least("n", "n_2") >= PARTS[0] * F.greatest("n", "n_2")).where(~late | enough_left)
    pairs = met.select(
        F.least("node", "node_2").alias("a"), F.greatest("node", "node_2").alias("b"), (F.col("n") + F.col("n_2")).alias("both"),
        F.greatest(F.col("n") - F.col("early"), F.col("n_2") - F.col("early_2")).alias("rest"), late.cast("int").alias("late"),
    )
    pairs = pairs.groupBy("a", "b").agg(F.first("both").alias("both"), F.first("rest").alias("rest"), F.sum("late").alias("late"), F.count(F.lit(1)).alias("shared"))
    return pairs.where((F.col("late") > 0) | (sum(PARTS) * (F.col("shared") + F.col("rest")) >= PARTS[0] * F.col("both"))).select("a", "b")


def _similar_counts(askers: pd.DataFrame, others: pd.DataFrame, main: int) -> pd.DataFrame:
    """Pairs ``a, b`` of different components that can still link by their token's places and by their counts."""
    counts = [np.frombuffer(b"".join(side["buckets"]), np.uint8).reshape(-1, BUCKETS) for side in (askers, others)]
    node, component, n = (others[c].to_numpy() for c in ("node", "component", "n"))
    full = (counts[1] == 255).any(axis=1)
    late, left = (others["place"] >= others["early"]).to_numpy(), n - others["place"].to_numpy()
    found = []
    for i, (own, home, size, place, early) in enumerate(zip(*(askers[c] for c in ("node", "component", "n", "place", "early")))):
        first = ~(late | (place >= early)) | (sum(PARTS) * np.minimum(left, size - place) >= PARTS[0] * (n + size))
        near = PARTS[1] * np.minimum(n, size) >= PARTS[0] * np.maximum(n, size)
        at = np.flatnonzero(first & near & (component != home) & ((component == main) | (own < node)))
        shared = np.minimum(counts[1][at], counts[0][i]).sum(axis=1, dtype=np.int64)
        if (counts[0][i] == 255).any():
            shared[:] = size
        shared = np.where(full[at], size, shared)
        at = at[sum(PARTS) * shared >= PARTS[0] * (n[at] + size)]
        found.append(pd.DataFrame({"a": np.minimum(own, node[at]), "b": np.maximum(own, node[at])}))
    return pd.concat(found)


def _block_pairs(own: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """The same for tokens of many sets: blocks of sets meet, and only pairs that can still link come out.

    What lies outside a token's largest component asks all others.  A set is
    sent once for each block that it meets, not once for each pair.
    """
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    counts = groups.select("token", "main", blocks(F.col("size") - F.col("most")).alias("asking"), blocks(F.col("size")).alias("asked"))
    members = saved(own.select("token", "node", "n", "place", "early", "component").join(counts, "token"), "block_members")
    described = sets.join(members.select("node").distinct(), "node").groupBy("node").agg(F.first("buckets").alias("buckets"))
    members = members.join(described, "node")
    mine = lambda n: F.pmod(F.hash("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    askers = members.where("component != main").withColumn("i", mine("asking")).withColumn("j", every("asked")).withColumn("asks", F.lit(True))
    others = members.withColumn("j", mine("asked")).withColumn("i", every("asking")).withColumn("asks", F.lit(False))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = held[["token", "i", "j"]].to_numpy()
            ends = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            yield from meet(held, [0, *ends])
            held = held[int(ends[-1]) if len(ends) else 0 :].reset_index(drop=True)
        if held is not None:
            yield from meet(held, [0, len(held)])

    def meet(rows: pd.DataFrame, cuts: list[int]) -> Iterator[pd.DataFrame]:
        for first, last in zip(cuts, cuts[1:]):
            block = rows[first:last]
            if block["asks"].any():
                yield _similar_counts(block[block["asks"]], block[~block["asks"]], block["main"].iloc[0])

    met = askers.unionByName(others).repartition("token", "i", "j").sortWithinPartitions("token", "i", "j")
    return met.select("token", "i", "j", "asks", "node", "n", "place", "early", "component", "main", "buckets").mapInPandas(compare, "a long, b long").distinct()


def linked_sets(docs: DataFrame, sets: DataFrame, spare: int = 16) -> DataFrame:
    """``node, component`` for all sets that link with another one.

    The first round's leaders are the sets that share most of their prefix.
    More leader rounds follow while the last one helped and comparing all that
    is left would make more than ``spare`` pairs per index row.
    """
    frequent = frequent_tokens(docs)
    index = saved(prefix_index(docs, frequent), "prefix_index")
    rows = index.count()
    central = index.groupBy("node").agg((-F.count(F.lit(1)) / F.first("n")).alias("rank"))
    links = labels = before = None
    turn = 0
    while True:
        own = index if labels is None else index.join(labels, "node", "left")
        own = own.withColumn("component", F.col("node") if labels is None else F.coalesce("component", "node"))
        ranked = own.join(central, "node") if turn == 0 else own.withColumn("rank", F.xxhash64("node", F.lit(turn)))
        best = F.min(F.struct("rank", F.col("node").alias("leader"), F.col("component").alias("leader_component")))
        teams = ranked.groupBy("token", "component").agg(F.count(F.lit(1)).alias("size"), best.alias("best"))
        groups = teams.groupBy("token").agg(
            F.sum("size").alias("size"), F.max(F.struct("size", "component")).alias("main"), F.min("best").alias("leader"), F.count(F.lit(1)).alias("teams")
        )
        groups = groups.where("teams > 1").select("token", "size", F.col("main.size").alias("most"), F.col("main.component").alias("main"), "leader")
        groups = saved(groups, "token_groups")
        left = groups.agg(F.sum((F.col("size") - F.col("most")) * F.col("size"))).first()[0]
        if not left:
            break
        final = turn > 0 and (left <= spare * rows or 10 * left > 9 * before)
        if final:
            few, many = groups.where(F.col("size") < MANY), groups.where(F.col("size") >= MANY)
            pairs = _all_pairs(own, few).union(_block_pairs(own, many, sets)).distinct()
        else:
            pairs = _leader_pairs(own, groups)
        found = saved(_verified(pairs, sets, docs, frequent), "links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = components(links)
        if final:
            break
        turn, before = turn + 1, left
    return labels if labels is not None else index.select("node", F.col("node").alias("component")).limit(0)


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id, row, n, component`` of every document; ``component`` names its group and is null without words."""
    sets = saved(token_sets(docs), "token_sets")
    labels = linked_sets(docs, sets.where("n > 0"))
    nodes = sets.where("n > 0").select("node").distinct().join(labels, "node", "left")
    named = nodes.select("node", F.coalesce("component", "node").alias("component"))
    return sets.drop("buckets").join(named, "node", "left").drop("node")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link when the Jaccard similarity of their five-word shingle sets
    is 0.75 or more; ``component_id`` is the smallest id that a document reaches
    by links.  A text of fewer than five words has its word sequence as its one
    shingle; a null, empty or blank one has none and links with nothing.
    Documents without an id still connect others and get the smallest id of
    their group.  An empty table gives an empty one.
    """
    rows = saved(_grouped(docs.select("doc_id", "text")), "grouped_documents")
    sizes = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("size"))
    grouped = join_counted(rows.where("component IS NOT NULL"), sizes, ["component"], "size")
    alone = rows.where("component IS NULL").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", F.col("n").alias("n_shingles"), "component_id"]
    return grouped.select(*columns).unionByName(alone.select(*columns))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows without an id stay only where no other row of the group has one.
    Rows without words are in no group and all stay.  An id may stand on
    several rows; each is judged by its own text.
    """
    rows = saved(_grouped(docs.select("doc_id", "text")), "grouped_documents")
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    first = rows.where("component IS NOT NULL").groupBy("component").agg(F.min(place).alias("first")).select("first.row")
    times = rows.groupBy("row").agg(F.count(F.lit(1)).alias("times"))
    kept = saved(first.join(times, "row").select("row", "times"), "kept_rows")
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    found = whole.join(kept, "row")
    once = found.where("times = 1").unionByName(found.where("times > 1").dropDuplicates(["row"])).select("doc.*")
    wordless = rows.where("component IS NULL").select("row").distinct()
    return once.unionByName(whole.join(wordless, "row", "left_semi").select("doc.*"))
