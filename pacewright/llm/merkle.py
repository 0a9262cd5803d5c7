"""Merkle manifests: a root hash that commits to a whole dataset, with an inclusion proof per row.

Each group of rows, such as a language, has its own tree, and a top-level tree combines their
subroots, so a group can be distributed and verified independently. A node is the SHA-256 of its
children's concatenated lowercase hex digests.

Trees are built with self-joins. At each level, every node is joined to its siblings by slot, which
yields its proof step, and the nodes in slot zero then emit the parents. All groups are processed
together and no key has more than ``arity`` nodes, so groups can be of any size. Texts are hashed
during the scan and are only shuffled when proofs are attached to them.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.llm.columns import AliasedInput
from pacewright.llm.ranges import with_row_index
from pacewright.operators.frames import aggregate, create_local_df
from pacewright.operators.skew import Lookup
from pacewright.session import unless_configured
from pacewright.sources.folders import stage

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

# Any other node without siblings is the last of its level, and still gets a parent.
_IS_ROOT_SQL = "position = 0 AND size(siblings) = 0"
_FULL_PATH_SQL = (
    f"if({_IS_ROOT_SQL}, path, array_prepend(path, struct(slot, siblings)))"
)

# Siblings must be hex digests. Otherwise a proof step could reconstruct a real document whose text
# contains a forged leaf.
_IS_WELL_FORMED_SQL = r"""forall(proof, step ->
    step.slot >= 0 AND step.slot <= size(step.siblings)
    AND forall(step.siblings, x -> x RLIKE r'\A[0-9a-f]{64}\z'))"""


@dataclass(frozen=True)
class Manifest:
    """The ``leaves`` with their siblings, and the ``paths`` from each sibling run to the root."""

    leaves: DataFrame
    paths: DataFrame
    fields: Sequence[str]
    id_column: str

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if it is empty."""
        row = self.paths.selectExpr(_to_hex("root")).first()
        return row and row[0]

    def entries(self) -> DataFrame:
        """Return one row per document with its id, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof lists, from the leaf upward, each node's ``slot`` and its ``siblings`` from left to
        right. This is all :func:`fold_proof` needs to recompute the root from the leaf.
        """
        return self._with_proofs(self.leaves)

    def verify(self, copy_df: DataFrame) -> DataFrame:
        """Return the :meth:`entries` with the root recomputed from each matching ``copy_df`` row.

        ``verified`` is true if this ``folded_root`` equals the root. An entry is matched to an
        identical row of the copy, falling back to the row with the same id and the smallest digest.
        A missing row has a null ``folded_root``, and an id found only in the copy gets a row with
        null entry columns. Neither is verified. Use :meth:`changes_since` to compare duplicate
        counts.
        """
        copy_digests = stage(_digests(copy_df, self.fields, self.id_column).distinct())
        min_digests = stage(aggregate(copy_digests, ["key"], "min(digest) AS other"))
        compared = self.leaves.join(
            copy_digests.selectExpr("*", "digest AS same").hint("merge"),
            ["key", "digest"],
            "left",
        ).join(min_digests.hint("merge"), "key", "left")
        entries = self._with_proofs(
            compared, f"{_to_hex('coalesce(same, other)')} AS found"
        )
        folded = entries.withColumn("folded_root", fold_proof("found", "proof")).drop(
            "found"
        )
        unmatched = min_digests.join(self.leaves.hint("merge"), "key", "left_anti")
        return folded.unionByName(
            unmatched.select(F.col("key.id").alias(self.id_column)),
            allowMissingColumns=True,
        ).selectExpr("*", "(folded_root = root) IS TRUE AS verified")

    def certify(self, docs: DataFrame) -> DataFrame:
        """Add each row's ``proof`` so that :func:`check_proofs` can verify it without the manifest.

        ``docs`` may be any subset of the dataset. Every row is returned once with its full text,
        and empty input gives empty output. Rows missing from the manifest get a null proof, and
        duplicates all get the proof of the first occurrence. An existing ``proof`` column is
        replaced, and other columns are unchanged.
        """
        first_leaf_sql = "min(struct(tree, run, slot, position, siblings)) AS first"
        deduplicated = aggregate(self.leaves, ["key", "digest"], first_leaf_sql)
        entries = self._with_proofs(deduplicated.select("key", "digest", "first.*"))
        proofs = stage(entries.select(_null_safe_key(self.id_column), "leaf", "proof"))
        aliased = AliasedInput(
            docs, key=_null_safe_key(self.id_column), leaf=leaf_digest(self.fields)
        )
        # Both sides are plain shuffles, so AQE can split partitions skewed by duplicate rows.
        joined = aliased.rows.join(proofs.hint("merge"), ["key", "leaf"], "left")
        return aliased.restore(joined, ["proof"])

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return one row per id whose rows differ from those in a ``previous`` manifest.

        ``n_added`` and ``n_removed`` count leaves, so an edited row has one of each and an extra
        duplicate counts as an addition. Null ids are treated like any other id, and identical
        datasets give an empty result. No text is needed, and groups with an unchanged subroot are
        skipped.
        """
        if list(self.fields) != list(previous.fields):
            raise ValueError("the two manifests do not hash the same fields")
        new_roots, old_roots = (
            m.paths.filter("run = 0")["tree", "subroot"] for m in (self, previous)
        )
        unchanged = Lookup(new_roots.intersect(old_roots).select("tree"))

        def get_candidate_leaves(manifest: Manifest, sign: int) -> DataFrame:
            leaves = manifest.leaves.selectExpr("tree", "key", "digest", f"{sign} AS n")
            return unchanged.join(leaves, ["tree"], "left_anti")

        candidates = get_candidate_leaves(self, 1).unionByName(
            get_candidate_leaves(previous, -1)
        )
        deltas = aggregate(candidates, ["key", "digest"], "sum(n) AS n").filter(
            "n != 0"
        )
        count_exprs = (
            "sum(greatest(n, 0)) AS n_added",
            "sum(greatest(-n, 0)) AS n_removed",
        )
        by_id = aggregate(deltas, ["key"], *count_exprs)
        return by_id.select(
            F.col("key.id").alias(self.id_column), "n_added", "n_removed"
        )

    def write(self, path: str) -> None:
        """Write the manifest to a new directory so that copies can be verified against it later."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.paths.write.parquet(f"{path}/paths")
        settings = [(list(self.fields), self.id_column)]
        schema = "fields array<string>, id_column string"
        create_local_df(self.leaves.sparkSession, settings, schema).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        leaves, paths, settings = (
            spark.read.parquet(f"{path}/{subdir}")
            for subdir in ("leaves", "paths", "settings")
        )
        return cls(leaves, paths, *settings.first())

    def _with_proofs(self, leaves: DataFrame, *extra_exprs: str) -> DataFrame:
        step_sql = f"struct(step.slot, transform(step.siblings, x -> {_to_hex('x')}) AS siblings)"
        return (
            leaves.join(self.paths.hint("merge"), ["tree", "run"])
            .selectExpr(
                "key.id",
                f"{_to_hex('digest')} AS leaf",
                *(f"{_to_hex(name)} AS {name}" for name in ("subroot", "root")),
                f"transform({_FULL_PATH_SQL}, step -> {step_sql}) AS proof",
                *extra_exprs,
            )
            .withColumnRenamed("id", self.id_column)
        )


def build_manifest(
    docs: DataFrame,
    *,
    arity: int = 8,
    fields: Sequence[str] = DEFAULT_FIELDS,
    id_column: str = "doc_id",
    group: str = "lang",
) -> Manifest:
    """Hash the ``fields`` of every row into a leaf and build one Merkle tree per ``group``.

    Leaves are sorted by id. Each run of up to ``arity`` consecutive nodes is hashed into a parent
    until one node remains. Subroots are sorted by the bytes of their group name.

    Null and empty fields hash differently, and texts are hashed in full. Null ids and groups sort
    first. Rows with the same id are ordered by leaf digest, and each duplicate row gets its own
    leaf. Other columns are ignored regardless of name. Empty input gives no entries and no root.
    """
    if arity < 2:
        raise ValueError("a tree needs an arity of 2 or more")
    tree_key = F.struct(F.col(group).cast("string").alias("name")).alias("tree")
    leaves = with_row_index(
        _digests(docs, fields, id_column, tree_key), "tree", ["key", "digest"]
    )
    levels, subroots = _build_tree_levels(leaves, arity)

    groups = subroots.selectExpr("0 AS tree", "tree AS below", "digest")
    top_levels, roots = _build_tree_levels(
        with_row_index(groups, "tree", ["below"]), arity
    )
    empty_path = "cast(array() AS array<struct<slot: int, siblings: array<binary>>>)"
    root_paths = roots.selectExpr(
        "tree", "position AS run", "digest AS root", f"{empty_path} AS path"
    )
    subroot_paths = _build_proof_paths(top_levels, root_paths).selectExpr(
        "below AS tree", "0L AS run", "digest AS subroot", "root", "path"
    )
    paths = subroot_paths
    if len(levels) > 1:
        parents = _build_proof_paths(levels[1:], subroot_paths)
        paths = parents.selectExpr("tree", "position AS run", "subroot", "root", "path")
    return Manifest(levels[0], stage(paths), tuple(fields), id_column)


def check_proofs(
    docs: DataFrame, root: str, *, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Verify each row's ``proof`` against a trusted root, adding ``folded_root`` and ``verified``.

    This is a single scan with no shuffle, so it also works on streams. ``verified`` proves that a
    row belongs to the dataset, not that the dataset is complete. A null or malformed proof gives a
    null ``folded_root``. Rows are hashed as in :func:`build_manifest`, including null fields and
    full texts. Duplicates get the same result, and empty input gives empty output. Existing columns
    are only replaced if they share a name with one of the two output columns.
    """
    aliased = AliasedInput(docs, leaf=leaf_digest(fields), proof=F.col("proof"))
    folded_root = F.when(F.expr(_IS_WELL_FORMED_SQL), fold_proof("leaf", "proof"))
    folded = aliased.rows.withColumn("folded_root", folded_root)
    checked = folded.withColumn(
        "verified", F.col("folded_root").eqNullSafe(parse_root(root))
    )
    return aliased.restore(checked, ["folded_root", "verified"])


def parse_root(text: str) -> str:
    """Lowercase a root digest. Reject a malformed one, since every row would fail against it."""
    if not re.fullmatch("[0-9a-fA-F]{64}", text or ""):
        raise ValueError(f"malformed root {text!r}: expected 64 hex digits")
    return text.lower()


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as ``<n_bytes>:<value>`` or ``-`` if null."""
    parts = []
    for value in (F.col(name).cast("string") for name in fields):
        length_prefix = F.concat(F.octet_length(value).cast("string"), F.lit(":"))
        parts += [F.coalesce(length_prefix, F.lit("-")), value]
    return F.sha2(F.concat_ws("", *parts), 256)


def fold_proof(leaf: str, proof: str) -> Column:
    """Recompute the root from a leaf and its proof. A null leaf gives null."""

    def hash_parent(node: Column, step: Column) -> Column:
        children = F.array_insert(step["siblings"], step["slot"] + 1, node)
        return F.when(node.isNotNull(), F.sha2(F.array_join(children, ""), 256))

    return F.aggregate(proof, leaf, hash_parent)


def _null_safe_key(id_column: str) -> Column:
    """Wrap the id in a struct to make a null-safe join key."""
    return F.struct(F.col(id_column).alias("id")).alias("key")


def _digests(
    docs: DataFrame, fields: Sequence[str], id_column: str, *extra_cols: Column
) -> DataFrame:
    """Select each row's join key and binary leaf digest, plus any extra columns."""
    return docs.select(
        _null_safe_key(id_column),
        F.unhex(leaf_digest(fields)).alias("digest"),
        *extra_cols,
    )


def _build_tree_levels(
    nodes: DataFrame, arity: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees bottom-up and return their levels and roots.

    A shorter tree propagates its root unchanged until the tallest tree is complete.
    """
    max_position = nodes.selectExpr("coalesce(max(position), 0)").first()[0]
    children_sql = f"transform(array_prepend(siblings, digest), x -> {_to_hex('x')})"
    parent_sql = (
        f"if({_IS_ROOT_SQL}, digest, unhex(sha2(array_join({children_sql}, ''), 256)))"
    )
    levels = []
    while max_position or not levels:
        # Both sides are already partitioned by run, so the sibling self-join needs no shuffle.
        with unless_configured(
            nodes.sparkSession, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"
        ):
            levels.append(stage(_with_siblings(nodes, arity)))
        first_children = levels[-1].filter("slot = 0")
        nodes = first_children.selectExpr(
            "tree", "run AS position", f"{parent_sql} AS digest"
        )
        max_position //= arity
    return levels, nodes


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add each node's ``run`` (sibling group), its ``slot`` in the run, and its sorted siblings."""
    partitioned = nodes.selectExpr(
        "*", f"position div {arity} AS run", f"int(position % {arity}) AS slot"
    ).repartition("tree", "run")
    slot_exprs = (
        ["slot ^ 1"]
        if arity == 2
        else [f"(slot + {n}) % {arity}" for n in range(1, arity)]
    )
    exploded = partitioned.selectExpr(
        "*", f"explode(array({', '.join(slot_exprs)})) AS beside"
    )
    siblings = partitioned.selectExpr(
        "tree", "run", "slot AS beside", "digest AS sibling"
    )
    collect_sql = (
        "collect_list(struct(beside, sibling)) FILTER (WHERE sibling IS NOT NULL)"
    )
    return aggregate(
        exploded.join(siblings.hint("merge"), ["tree", "run", "beside"], "left"),
        partitioned.columns,
        f"sort_array({collect_sql}).sibling AS siblings",
    )


def _build_proof_paths(
    levels: Sequence[DataFrame], parent_paths: DataFrame
) -> DataFrame:
    """Return the lowest level's nodes with their full ``path`` and the inherited parent columns.

    ``parent_paths`` holds the remaining path to the root for each ``run`` of the highest level.
    """
    inherited_cols = parent_paths.drop("tree", "run").columns
    for level in reversed(levels):
        joined = level.join(parent_paths.hint("merge"), ["tree", "run"])
        nodes = joined.withColumn("path", F.expr(_FULL_PATH_SQL))
        parent_paths = nodes.selectExpr("tree", "position AS run", *inherited_cols)
    return nodes


def _to_hex(digest: str) -> str:
    return f"lower(hex({digest}))"
