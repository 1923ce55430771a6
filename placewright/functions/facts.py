"""Boolean predicates on a feature's tags, evaluated in one pass and stored in the ``facts`` bitmask.

A Spark map lookup is a linear scan of the keys, and the admission and confidence rules would need
hundreds of them. Instead, each predicate is registered once as a fact. A single pass maps every tag
to its bitmask through a lookup table, and the rules become bit tests, which keeps generated code small.
"""

import json
from collections.abc import Iterable, Mapping
from functools import cache
from typing import NamedTuple

from placewright.functions.text import SPACES, bind, non_blank, quote

_UNSET_VALUES = ("", "no")
_MAX_FACTS = 63
_FACT_MASKS_SCHEMA = (
    "array<map<string,struct<listed:map<string,bigint>,other:bigint,blank:bigint>>>"
)


class _Fact(NamedTuple):
    present: frozenset[str]
    with_text: frozenset[str]
    switched_on: frozenset[str]
    values: dict[str, frozenset[str]]

    def follows_from(self, key: str, value: str) -> bool:
        return (
            key in self.present
            or (key in self.with_text and value.strip(SPACES) != "")
            or (key in self.switched_on and value not in _UNSET_VALUES)
            or value in self.values.get(key, ())
        )


_fact_registry: list[_Fact] = []


def register_fact(
    *present: str,
    with_text: Iterable[str] = (),
    switched_on: Iterable[str] = (),
    values: Mapping[str, Iterable[str]] | None = None,
) -> str:
    """Register a fact and return the SQL predicate that tests its bit. Call this at import time.

    The fact is true if any ``present`` key exists, any ``with_text`` key is non-blank, any
    ``switched_on`` key is neither '' nor 'no', or any key in ``values`` has one of its listed
    values. A key ending in a colon matches every key in that namespace.
    """
    if len(_fact_registry) == _MAX_FACTS or all_facts.cache_info().currsize:
        raise RuntimeError("no more facts can be declared")
    values_by_key = {key: frozenset(options) for key, options in (values or {}).items()}
    _fact_registry.append(
        _Fact(
            frozenset(present),
            frozenset(with_text),
            frozenset(switched_on),
            values_by_key,
        )
    )
    return f"(facts & {1 << len(_fact_registry) - 1}L != 0L)"


def _fact_masks_for_key(key: str) -> dict:
    """Return a key's fact bitmasks for each listed value, for any other text, and for a blank value."""
    lookup_keys = {key, key[: key.find(":") + 1]}

    def compute_mask(value: str) -> int:
        return sum(
            any(fact.follows_from(k, value) for k in lookup_keys) << bit
            for bit, fact in enumerate(_fact_registry)
        )

    known_values = {
        *_UNSET_VALUES,
        *(
            v
            for fact in _fact_registry
            for k in lookup_keys
            for v in fact.values.get(k, ())
        ),
    }
    default_mask = compute_mask("any other text")
    value_masks = {
        v: compute_mask(v)
        for v in sorted(known_values)
        if compute_mask(v) != default_mask
    }
    return {
        "listed": value_masks or None,
        "other": default_mask,
        "blank": compute_mask(" "),
    }


def _fact_masks_by_key_length(keys: list[str]) -> str:
    """Return SQL for the bitmask lookup table: an array of small maps indexed by key length."""
    buckets = [
        {key: _fact_masks_for_key(key) for key in keys if len(key) == n} or None
        for n in range(max(map(len, keys)) + 1)
    ]
    return f"from_json({quote(json.dumps(buckets, separators=(',', ':')))}, '{_FACT_MASKS_SCHEMA}')"


@cache
def all_facts() -> str:
    """Return SQL that computes the ``facts`` bitmask from the ``tags`` column."""
    keys = sorted(
        {key for fact in _fact_registry for key_group in fact for key in key_group}
    )
    key_table, namespace_table = (
        _fact_masks_by_key_length([k for k in keys if k.endswith(":") == is_prefix])
        for is_prefix in (False, True)
    )
    fallback_mask = f"IF(p.other = p.blank OR {non_blank('v')}, p.other, p.blank)"
    key_lookup = f"get({key_table}, octet_length(k))[k]"
    namespace_lookup = f"get({namespace_table}, instr(k, ':'))[left(k, instr(k, ':'))]"
    tag_mask = bind(
        f"IF(p IS NULL, 0L, coalesce(p.listed[v], {fallback_mask}))",
        p=f"coalesce({key_lookup}, {namespace_lookup})",
    )
    return f"aggregate(map_values(transform_values(tags, (k, v) -> {tag_mask})), 0L, (a, b) -> a | b)"
