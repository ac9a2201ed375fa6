"""Entity specs: the keyed source tables whose changes the pipeline accepts.

An entity is declared, not coded: its name, key member and a list of member
rules. From the rules the library derives the contract check (which members
break which rule), the normalised values of accepted images, and the typed
columns of changelog-derived change rows. Adding an entity or a rule needs
no Python UDF; every check is a Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import json as J

TEXT, INTEGER, NUMBER, OPTIONAL_TEXT = "text", "integer", "number", "optional_text"

_SPARK_TYPES = {
    TEXT: "string",
    INTEGER: "bigint",
    NUMBER: "double",
    OPTIONAL_TEXT: "string",
}


@dataclass(frozen=True)
class Member:
    """One member of a row image and the rule it must meet.

    kind: ``text`` (non-empty string), ``integer`` (integer-like),
    ``number`` (number or numeric text, not NaN) or ``optional_text``
    (string or null). ``required`` members must be present; optional ones may
    be absent, and then take ``default``. ``nullable`` lets an explicit null
    through. ``minimum`` with ``exclusive`` bounds numbers; ``choices``
    restricts text, compared upper-cased, and the accepted value is upper-cased.
    """

    name: str
    kind: str
    required: bool = True
    nullable: bool = False
    minimum: float | None = None
    exclusive: bool = False
    choices: tuple[str, ...] | None = None
    default: object = None

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Entity:
    name: str
    key: str
    members: tuple[Member, ...]
    topic_marker: str = field(default="")

    @property
    def marker(self) -> str:
        return self.topic_marker or self.name

    @property
    def member_names(self) -> list[str]:
        return [m.name for m in self.members]

    def value_columns(self) -> list[tuple[str, str]]:
        return [(m.name, m.spark_type) for m in self.members]

    def state_schema(self) -> T.StructType:
        """Schema of the entity's current-state table."""
        fields = [T.StructField(n, _to_type(t)) for n, t in self.value_columns()]
        fields += [
            T.StructField("_cdc_op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("_lsn", T.LongType()),
            T.StructField("_is_deleted", T.BooleanType()),
            T.StructField("_last_synced_at", T.TimestampType()),
        ]
        return T.StructType(fields)

    # -- contract ------------------------------------------------------------

    def member_columns(self, prefix: str) -> dict[str, str]:
        """Column names that receive this entity's image members."""
        return {m.name: f"{prefix}{m.name}" for m in self.members}

    def with_image_members(self, df: DataFrame, image_col: str, prefix: str) -> DataFrame:
        """Materialise the image's members (and their JSON kinds) as columns."""
        return J.with_members(df, image_col, self.member_columns(prefix))

    def with_values(self, df: DataFrame, prefix: str) -> DataFrame:
        """Add each image member as its column type would hold it, in ``<member column>__n``.

        The image's members must already be columns (``with_image_members``).
        """
        values = {}
        for m in self.members:
            name = f"{prefix}{m.name}"
            value = {INTEGER: J.integer_like, NUMBER: J.number_like}.get(m.kind, J.as_string)(name)
            if m.choices is not None:
                value = f"upper({value})"
            if m.default is not None:
                value = f"CASE WHEN `{name}` IS NULL THEN {_literal(m.default)} ELSE {value} END"
            values[f"{name}__n"] = value
        return J.with_sql(df, values)

    def problems(self, prefix: str, image_keys: str) -> str:
        """SQL text of the rules an insert/update/snapshot image breaks.

        An array of ``struct(member, rule)`` for every broken, missing or extra
        member, empty when the image passes. Needs ``with_values`` first.
        """
        found = []
        for m in self.members:
            name = f"{prefix}{m.name}"
            value, k = f"`{name}__n`", f"`{J.kind_column(name)}`"
            rules = []
            if m.nullable or m.kind == OPTIONAL_TEXT:
                rules.append((f"{k} = '{J.NULL}'", None))
            if m.kind == INTEGER:
                rules.append((f"{value} IS NULL", "int_parsing"))
            elif m.kind == NUMBER:
                rules.append((f"{value} IS NULL", "float_parsing"))
            else:
                rules.append((f"{k} <> '{J.STRING}'", "string_type"))
            if m.kind == TEXT:
                rules.append((f"length({value}) < 1", "string_too_short"))
            if m.choices is not None:
                rules.append((f"{value} NOT IN ({', '.join(map(_literal, m.choices))})", "literal_error"))
            if m.minimum is not None:
                below, rule = ("<=", "greater_than") if m.exclusive else ("<", "greater_than_equal")
                rules.append((f"{value} {below} {m.minimum}", rule))
            rules.insert(0, (f"`{name}` IS NULL", "missing" if m.required else None))
            broken = " ".join(f"WHEN {test} THEN {'NULL' if rule is None else _literal(rule)}" for test, rule in rules)
            found.append(f"named_struct('member', '{m.name}', 'rule', CASE {broken} END)")
        known = ", ".join(f"'{name}'" for name in self.member_names)
        extra = f"transform(array_except({image_keys}, array({known})), x -> named_struct('member', x, 'rule', 'extra_forbidden'))"
        return f"concat(filter(array({', '.join(found)}), p -> p.rule IS NOT NULL), coalesce({extra}, array()))"

    def delete_values(self, prefix: str) -> dict[str, Column]:
        """Members of a delete image, each cast to its column type where it casts, else NULL."""
        out = {}
        for m in self.members:
            text = J.cast_member(f"{prefix}{m.name}", m.spark_type)
            out[m.name] = F.expr(f"upper({text})" if m.choices is not None else text)
        return out

    def typed_values(self, df: DataFrame, image_col: str, op_col: str, prefix: str) -> DataFrame:
        """Add the typed value columns of a stored image: normalised for r/c/u, cast for d.

        Adds one column per entity member (named as the member) and drops the
        helper columns; ``image_col`` must hold the row image as VARIANT.
        """
        df = self.with_values(self.with_image_members(df, image_col, prefix), prefix)
        deleted = self.delete_values(prefix)
        df = df.withColumns(
            {name: F.when(F.col(op_col) == "d", deleted[name]).otherwise(F.col(f"{prefix}{name}__n")) for name in self.member_names}
        )
        helpers = [c for col in self.member_columns(prefix).values() for c in (col, J.kind_column(col), f"{col}__n")]
        return df.drop(*helpers)


def _literal(value: object) -> str:
    """A rule's constant as SQL text."""
    return "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)


def _to_type(name: str) -> T.DataType:
    return {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}[name]


# Order statuses the orders contract accepts (compared upper-cased).
ORDER_STATUSES = ("PENDING", "PROCESSING", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED")

ORDERS = Entity(
    name="orders",
    key="order_id",
    members=(
        Member("order_id", TEXT),
        Member("customer_id", TEXT),
        Member("product_id", TEXT),
        Member("quantity", INTEGER, minimum=0, exclusive=True),
        Member("total_price", NUMBER, minimum=0),
        Member("status", TEXT, required=False, choices=ORDER_STATUSES, default="PENDING"),
        Member("created_at", OPTIONAL_TEXT, required=False, nullable=True),
        Member("updated_at", OPTIONAL_TEXT, required=False, nullable=True),
    ),
)

INVENTORY = Entity(
    name="inventory",
    key="sku",
    members=(
        Member("sku", TEXT),
        Member("warehouse_id", TEXT),
        Member("available_stock", INTEGER, minimum=0),
        Member("reserved_stock", INTEGER, required=False, minimum=0, default=0),
        Member("last_restocked_at", OPTIONAL_TEXT, required=False, nullable=True),
    ),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (ORDERS, INVENTORY)}
