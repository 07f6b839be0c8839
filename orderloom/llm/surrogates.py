"""Pseudonymize PII with format-preserving surrogates so that the text still reads naturally.

A surrogate is a keyed function of the entity, so mentions are replaced consistently across the corpus without shared
state. It is either the next value in a keyed permutation of the format's domain, or a synthetic name. Spark then
checks the distinct entities for collisions and reassigns any surrogate that matches a real value or another entity's
surrogate. Only these overrides are joined back to the documents.
"""

import hashlib
import re
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.entities import find_mentions
from orderloom.llm.formats import FormatDomain
from orderloom.llm.invented import SUBSTITUTION_POOLS, generate_synthetic_name
from orderloom.llm.mentions import Entity
from orderloom.llm.texts import (
    row_key,
    temp_column_name,
    to_utf8_bytes,
    map_rows_in_arrow,
)
from orderloom.operators.frames import union_by_name
from orderloom.operators.joins import lookup
from orderloom.operators.ordered import build_ordered_groups
from orderloom.operators.timeline import with_point_in_time_sums
from orderloom.sources.scratch import (
    Materializer,
    materialize,
    materialize_counted,
    working_space,
)

# For these kinds, the entity value is a suffix of the mention's alphanumeric characters, with separators removed.
_SEPARATED_KINDS = ("phone", "card", "ssn", "iban", "private_key")
_NONZERO_GROUP = re.compile(r"\b0*[1-9a-f][0-9a-f]*", re.IGNORECASE)


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace names, e-mail and IP addresses, phone, card, account and social security numbers and credentials.

    Entities map one-to-one to surrogates across the corpus. No surrogate matches a value in the corpus, except that
    initials and the most common names are permuted within their gender and script. Each mention keeps its own case,
    separators and dialling prefix. The mapping cannot be recomputed without ``secret``. A format runs out of
    surrogates only if the corpus contains over half of its possible values; the remaining entities then get
    placeholders such as ``[ipv4-f9efb8ad7a2d2b33]``.

    Adds ``surrogates`` with the ``kind``, ``start`` and ``end`` (exclusive, in code points) of each replacement in the
    new ``text``. Texts without entities, including null and empty ones, are unchanged. Duplicate rows and null ids are
    allowed. Texts are scanned without truncation. When mentions overlap, the more specific kind takes precedence. An
    existing ``surrogates`` column is overwritten, and empty input returns an empty DataFrame.
    """
    key = hashlib.sha256(secret.encode()).digest()
    row_key_col = temp_column_name("row")
    overrides_col = temp_column_name("moved")
    rewritten_col = temp_column_name("rewritten")
    with working_space(docs.sparkSession) as materializer:
        schema = "entities array<struct<kind: string, value: string>>"
        extracted = map_rows_in_arrow(
            docs.select("doc_id", "text"),
            _extract_distinct_entities,
            schema,
            to_utf8_bytes(),
        )
        doc_entities = materializer(
            extracted.select(
                row_key().alias(row_key_col), F.explode("entities").alias("entity")
            )
        )
        entities = (
            doc_entities.filter(F.col("entity.kind") != "initial")
            .groupBy("entity")
            .count()
        )
        is_name = F.col("entity.kind").endswith("_name")
        names = entities.filter(
            is_name & ~F.col("entity.value").isin(*SUBSTITUTION_POOLS)
        )
        overrides = materializer(
            union_by_name(
                [
                    _resolve_value_collisions(
                        entities.filter(~is_name), key, materializer
                    ),
                    *_resolve_name_conflicts(names, key, materializer),
                ]
            )
        )
        doc_overrides = lookup(
            doc_entities,
            overrides,
            "entity",
            "surrogate",
            how="inner",
            spread_by=row_key_col,
        ).groupBy(row_key_col)
        doc_overrides = materialize(
            doc_overrides.agg(
                F.collect_set(F.struct("entity.*", "surrogate")).alias(overrides_col)
            )
        )

    docs_with_overrides = docs.withColumn(row_key_col, row_key()).join(
        doc_overrides, row_key_col, "left"
    )
    schema = f"{rewritten_col} string, surrogates array<struct<kind: string, start: long, end: long>>"
    replaced = map_rows_in_arrow(
        docs_with_overrides,
        partial(_replace_mentions, key),
        schema,
        to_utf8_bytes(),
        F.col(overrides_col),
    )
    return replaced.withColumn("text", F.coalesce(rewritten_col, "text")).drop(
        row_key_col, overrides_col, rewritten_col
    )


def generate_surrogate(key: bytes, entity: Entity) -> str:
    """Return the default surrogate for an entity, before collision resolution."""
    if entity.kind.endswith(("_name", "initial")):
        return generate_synthetic_name(key, entity)
    domain = FormatDomain(key, entity)
    return domain.value_at((domain.position + 1) % domain.size)


def _resolve_value_collisions(
    entities: DataFrame, key: bytes, materializer: Materializer
) -> DataFrame:
    """Return a ``surrogate`` override for each ``entity`` that is not assigned the next value in its domain.

    In domain order, each entity takes the first unassigned free value after its own. The last assignments shift back
    as needed to fit within the domain. Running sums compute all assignments at once, however dense the domain is.
    """

    def locate_in_domain(entity: dict) -> tuple:
        domain = FormatDomain(key, Entity(**entity))
        return domain.name, domain.size, domain.position

    def get_surrogate_at(entity: dict, position: int) -> tuple[str]:
        digest = hashlib.blake2b(
            entity["value"].encode(), key=key, digest_size=8
        ).hexdigest()
        return (
            (
                FormatDomain(key, Entity(**entity)).value_at(position)
                if position >= 0
                else f"[{entity['kind']}-{digest}]"
            ),
        )

    positions = map_rows_in_arrow(
        entities.select("entity"),
        locate_in_domain,
        "ring binary, size long, position long",
        F.col("entity"),
    )
    rank = F.col("rank")
    free_before = F.col("position") - F.col("rank") + 1
    ranked = build_ordered_groups(positions, ["ring"], ["position"]).with_running_sum(
        "rank", F.lit(1)
    )
    ranked = (
        ranked.with_total("real", F.lit(1))
        .with_running_max("lead", free_before - rank)
        .to_frame()
    )
    # 1-based index into the domain's free values. An index below 1 means no value is left for the entity.
    free_index = rank + F.least(F.col("lead") + 1, F.col("size") - 2 * F.col("real"))
    assignments = materializer(
        ranked.select(
            "entity",
            "ring",
            "position",
            free_index.alias("free"),
            free_before.alias("free_before"),
        )
    )
    occupied = assignments.select(
        "ring", F.col("free_before").alias("free"), F.lit(1).alias("real_before")
    )
    target_position = F.col("free") - 1 + F.col("real_before")
    reassigned = with_point_in_time_sums(assignments, occupied, "ring", "free").filter(
        target_position != F.col("position") + 1
    )
    return map_rows_in_arrow(
        reassigned,
        get_surrogate_at,
        "surrogate string",
        F.col("entity"),
        target_position,
    ).select("entity", "surrogate")


def _resolve_name_conflicts(
    names: DataFrame, key: bytes, materializer: Materializer
) -> list[DataFrame]:
    """Return ``surrogate`` overrides for names whose default collides or whose kind differs from the canonical one.

    A name's canonical kind is the most frequent among documents that specify one. When several names compete for a
    free surrogate, it goes to the one that sorts first.
    """
    canonical_name = F.max(
        F.struct(F.col("entity.kind") != "given_name", "count", "entity")
    )["entity"].alias("name")
    distinct_names = names.groupBy("entity.value").agg(
        canonical_name, F.collect_list("entity").alias("entities")
    )
    pending, pending_count = materialize_counted(distinct_names, materializer)
    used_values = pending.select(F.col("value").alias("surrogate"))
    overrides = []
    for attempt in count():
        if not pending_count:
            return overrides
        generate_candidate = partial(
            lambda attempt_number, name: (
                generate_synthetic_name(key, Entity(**name), attempt_number),
            ),
            attempt,
        )
        candidates = materializer(
            map_rows_in_arrow(
                pending, generate_candidate, "surrogate string", F.col("name")
            )
        )
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min("value").alias("value")
        )
        accepted = deduplicated.join(used_values, "surrogate", "left_anti").select(
            "value", F.lit(True).alias("has_won")
        )
        flagged = materializer(candidates.join(accepted, "value", "left"))
        resolved = flagged.filter("has_won").withColumn("entity", F.explode("entities"))
        overrides.append(
            resolved.filter(
                F.lit(attempt > 0) | (resolved.entity != resolved.name)
            ).select("entity", "surrogate")
        )
        pending = flagged.filter(F.isnull("has_won")).select(pending.columns)
        # Every candidate so far is either a real value or has already been assigned.
        used_values = used_values.union(candidates.select("surrogate"))
        pending_count = pending.count()


def _extract_distinct_entities(text: bytes) -> tuple[list[Entity]]:
    return (
        list(
            {mention.entity for mention in find_mentions(text.decode(errors="replace"))}
        ),
    )


def _replace_mentions(
    key: bytes, raw: bytes, moved: list[dict] | None
) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Return the rewritten text (None if there are no mentions) and the surrogate spans within it."""
    text = raw.decode(errors="replace")
    surrogate_by_entity = {
        Entity(row["kind"], row["value"]): row["surrogate"] for row in moved or ()
    }
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    for start, end, entity in find_mentions(text):
        if entity not in surrogate_by_entity:
            surrogate_by_entity[entity] = generate_surrogate(key, entity)
        replacement = _format_surrogate(
            surrogate_by_entity[entity], text[start:end], entity.kind
        )
        parts += text[input_offset:start], replacement
        output_offset += start - input_offset + len(replacement)
        spans.append((entity.kind, output_offset - len(replacement), output_offset))
        input_offset = end
    return "".join(parts) + text[input_offset:] if spans else None, spans


def _format_surrogate(value: str, mention: str, kind: str) -> str:
    """Format a surrogate to match the case, separators and padding of the original mention."""
    if value.startswith("["):
        return value
    if kind in _SEPARATED_KINDS:
        characters = reversed(value)
        return "".join(
            next(characters, old) if old.isalnum() else old for old in reversed(mention)
        )[::-1]
    if kind == "ipv6":
        groups = (group for group in value.split(":") if group != "0")
        formatted = _NONZERO_GROUP.sub(
            lambda match: next(groups).zfill(len(match[0])), mention
        )
        return formatted.upper() if mention.isupper() else formatted
    if kind.endswith("_name"):
        formatted = value.upper() if mention.isupper() else value.title()
        formatted = formatted.replace("'", "’") if "’" in mention else formatted
        return (
            formatted[0].lower() + formatted[1:] if mention[0].islower() else formatted
        )
    if kind == "email" and len(value) == len(mention):
        return "".join(
            new.upper() if old.isupper() else new for new, old in zip(value, mention)
        )
    return value
