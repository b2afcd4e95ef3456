"""Manifest, conversation tree and source mixture against plain versions on small made-up rows."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import manifest as merkle
from fleetlake.llm import mixture
from fleetlake.llm.conversation_tree import dialogs, prefix_nodes
from fleetlake.llm.double_array import DoubleArray


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        nodes = levels[-1]
        levels.append([digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)])
    return levels


def plain_way(levels, place):
    siblings = ""
    for nodes in levels[:-1]:
        siblings += "".join(nodes[place ^ 1 : (place ^ 1) + 1])
        place //= 2
    return siblings


@pytest.fixture(scope="module")
def leaves(spark):
    chance = random.Random(1)
    rows = [(i, chance.choice([None, "", "de", "en", "en", "en", "é"]), f"text {i % 50}", "x") for i in range(1500)]
    rows += [(None, "en", None, "y"), (None, "en", None, "y"), (7, "xx", "only one", None)]
    return spark.createDataFrame(rows, "doc_id bigint, lang string, text string, root string").repartition(5).cache()


def test_manifest_equals_plain_trees(leaves):
    own = merkle.field_digest("doc_id", "lang", "text")
    tampered = F.when(F.col("doc_id") % 7 == 0, merkle.field_digest("doc_id", "lang", F.lit("changed")))
    rows = merkle.manifest(leaves, own, tampered).collect()
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = defaultdict(list)
    for doc, lang, text, _ in leaves.collect():
        groups[lang].append((doc is not None, doc or 0, digest(field(doc) + field(lang) + field(text)), doc))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_levels([leaf for *_, leaf, _ in sorted(groups[name])]) for name in names]
    top = plain_levels([tree[-1][0] for tree in trees])
    expected = []
    for at, (name, tree) in enumerate(zip(names, trees, strict=True)):
        for place, (*_, leaf, doc) in enumerate(sorted(groups[name])):
            expected.append((str(doc), leaf, tree[-1][0], top[-1][0], plain_way(tree, place) + plain_way(top, at)))
    assert sorted((str(r["id"]), *r[1:5]) for r in rows) == sorted(expected)
    langs = {row["doc_id"]: row["lang"] for row in leaves.collect()}
    for row in rows:
        assert merkle.folded(row["leaf"], row["siblings"], row["turns"]) == row["root"]
        changed = row["id"] is not None and row["id"] % 7 == 0
        later = digest(field(row["id"]) + field(langs[row["id"]]) + field("changed")) if changed else row["leaf"]
        if row["id"] != 7:  # in two languages
            assert row["version_root"] == merkle.folded(later, row["siblings"], row["turns"])
        assert (row["version_root"] == row["root"]) is not changed


def test_versions_share_untouched_nodes():
    first = merkle.grown([digest(str(i)) for i in range(8)], 3)
    second = merkle.replaced(first, 3, 5, digest("new"))
    assert second.left is first.left and second.right.right is first.right.right
    assert first == merkle.grown([digest(str(i)) for i in range(8)], 3)
    assert second == merkle.grown([digest("new" if i == 5 else str(i)) for i in range(8)], 3)


def plain_nodes(talks):
    """(conv_id, turns) to the rows of the tree, by walking all prefixes."""
    members = defaultdict(list)
    for conv, turns in talks:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    ends = defaultdict(list)
    for conv, turns in talks:
        ends[tuple(turns)].append(conv)
    least = lambda node: min((c for c in members[node] if c is not None), default=None)

    def below(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return [
        (least(node), len(node), least(node[:-1]) if node else None, len(members[node]), len(children[node]), *below(node),
         digest(",".join(map(str, sorted(c for c in ends[node] if c is not None)))))
        for node in members
    ]


def made_up_talks(chance, count):
    """Chats of nonsense turns, made up for these tests; a third begin alike and many are copies."""
    talks = {}
    for conv in range(count):
        turns = [(chance.choice(["user", "bot"]), chance.choice(["", "é", "hello", "why not"])) for _ in range(chance.randint(1, 6))]
        talks[conv] = [("system", "be nice"), ("user", "hi")] + turns[:-3] if conv % 3 == 0 else turns
    return talks


@pytest.mark.parametrize("partitions", ["1", "7", "60"])
def test_conversation_tree_equals_all_prefixes(spark, partitions):
    talks = made_up_talks(random.Random(2), 300)
    talks[None] = [("user", "hi")]
    rows = [(conv, turn if turn else None, role, text or None) for conv, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    conversations = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(4)
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turnless = spark.createDataFrame([(1000, []), (1001, [])], "conv_id bigint, turns array<string>")
        found = prefix_nodes(dialogs(conversations).union(turnless)).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = plain_nodes([*talks.items(), (1000, []), (1001, [])])
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_double_array_holds_all_prefixes():
    chance = random.Random(3)
    sequences = sorted({tuple(chance.choices([*range(9), 500], k=chance.randint(0, 7))) for _ in range(800)})
    trie = DoubleArray([list(s) for s in sequences])
    prefixes = {s[:n] for s in sequences for n in range(len(s) + 1)}
    states = {prefix: trie.walk(list(prefix))[-1] for prefix in prefixes}
    assert len(set(states.values())) == len(prefixes) == len(trie.states)
    assert all(len(trie.walk([*prefix, 77])) == len(prefix) + 1 for prefix in prefixes)
    assert len(trie.check) < 2 * len(prefixes) + 1000


def test_targets_share_what_a_source_lacks():
    sizes = {"a": 10, "b": 1000, "c": 90, None: 100}
    targets = mixture.word_targets(sizes, mixture.repeated_weights(list(sizes)))
    assert targets["a"] == 30 and sum(targets.values()) == pytest.approx(1200)
    assert targets["c"] == pytest.approx(targets["b"] / 2) or targets["c"] == 270
    assert mixture.word_targets({"a": 0}, {"a": 1}) == {"a": 0.0}


def test_mixture_meets_targets_with_the_greatest_entropy(spark):
    chance = random.Random(4)
    rows = [
        (i, " ".join(["w"] * min(3000, int(chance.paretovariate(1.1) * 20))), chance.choice(["a"] * 6 + ["b", "c", "d", None]))
        for i in range(3000)
    ]
    rows += [(None, None, "a"), (5, "", "b"), (5, "word \n word", "e"), (6, "word", "e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixture.mix_sources(docs.repartition(6))
    found = mixed.collect()
    assert len(found) == len(rows)
    taken, largest = defaultdict(int), defaultdict(int)
    for row in found:
        assert 0 <= row["copies"] <= 3
        taken[row["source"]] += row["copies"] * row["size"]
        largest[row["source"]] = max(largest[row["source"]], row["size"])
    targets = {row["source"]: (row["target"], row["source_size"]) for row in found}
    for name, (target, own) in targets.items():
        assert abs(taken[name] - target) <= largest[name], (name, taken[name], target)
        assert own == sum(len((text or "").split()) for _, text, source in rows if source == name)
    again = mixture.mix_sources(docs.repartition(2))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, found))


def test_tilts_are_the_solution_of_the_dual(spark):
    counts = spark.createDataFrame([(0, 10, 50), (0, 400, 5), (1, 3, 7), (1, 90, 1)], "place int, size bigint, docs bigint")
    targets, means, totals = [400.0, 330.0], [2500 / 55, 111 / 8], [2500, 111]
    tilts = mixture.balance(counts, targets, means, totals)
    sums = counts.groupBy("place").agg(F.sum(F.col("docs") * F.col("size") * mixture.rate(tilts, means))).collect()
    assert dict(sums) == pytest.approx(dict(enumerate(targets)), abs=0.5)


def test_no_rows(spark, leaves):
    none = leaves.limit(0)
    assert merkle.manifest(none, F.lit("x")).count() == 0
    assert mixture.mix_sources(none, source="lang").count() == 0
    talks = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert prefix_nodes(dialogs(talks)).count() == 0
