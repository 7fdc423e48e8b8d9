"""Report configuration and its validation."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from pathlib import Path
from typing import Any
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from adstrata.operators.flatten import ActionEvent
from adstrata.plans.hierarchy import AD_SET_DELIMITER, CAMPAIGN_DELIMITER

SUBJECTS = ("ad", "campaign")
_NAME_PATTERN = re.compile(r"\w+", re.ASCII)

# Maps the SQL warehouse type names allowed in a configuration to Spark SQL types.
TYPE_ALIASES = {
    "bool": "boolean",
    "int64": "bigint",
    "float64": "double",
    "numeric": "decimal(38,9)",
    "datetime": "timestamp_ntz",
}


class ReportConfigError(ValueError):
    """Raised when a report cannot be built from its configuration."""


@dataclass(frozen=True)
class Field:
    """A column: a Spark SQL `expression` over the subject's fields, cast to a Spark SQL `type`.

    A metric expression must include its aggregate function, e.g. `sum(cost) / sum(clicks)`. The
    field is included in the report if `default` or `active` is set.
    """

    name: str
    type: str
    expression: str
    default: bool = False
    active: bool = False

    @property
    def spark_type(self) -> str:
        return TYPE_ALIASES.get(self.type.lower(), self.type)


@dataclass(frozen=True)
class Conversion:
    """An action type exposed as `actions_<output_name>` and `action_values_<output_name>`."""

    event_name: str
    output_name: str


@dataclass(frozen=True)
class PatternFilter:
    """Keep rows whose `dimension` matches the regex `expression`; inverted if `result` is false."""

    dimension: str
    expression: str
    result: bool = True


@dataclass(frozen=True)
class ReportConfig:
    """Configuration for a report on daily ad (`subject` "ad") or monthly campaign ("campaign") data.

    Expressions are executed as raw SQL, so configurations must come from a trusted source.
    """

    name: str
    subject: str
    dimensions: Sequence[Field] = ()
    metrics: Sequence[Field] = ()
    conversions: Sequence[Conversion] = ()
    actions: bool = True
    action_values: bool = True
    account_ids: Sequence[str | int] = ()
    regexp_filters: Sequence[PatternFilter] = ()
    campaign_delimiter: str = CAMPAIGN_DELIMITER
    ad_set_delimiter: str = AD_SET_DELIMITER
    timezone: str = "UTC"
    post_url_prefix: str = "https://social.example/"
    active: bool = True

    def __post_init__(self) -> None:
        if errors := self._problems():
            raise ReportConfigError(f"Report {self.name}: {'; '.join(errors)}")

    def _problems(self) -> list[str]:
        column_names = [field.name for field in self.fields]
        output_names = [conversion.output_name for conversion in self.conversions]
        errors = [
            f"{name!r} is not made of letters, digits and underscores"
            for name in (self.name, *column_names, *output_names)
            if not _NAME_PATTERN.fullmatch(name)
        ]
        for names in (column_names, output_names):
            counts = Counter(name.lower() for name in names)
            errors += [
                f"{name} is named twice" for name, count in counts.items() if count > 1
            ]
        if not column_names:
            errors.append("no field is default or active")
        if self.subject not in SUBJECTS:
            errors.append(f"the subject must be one of {', '.join(SUBJECTS)}")
        if isinstance(self.account_ids, str):
            errors.append("account_ids must be a list")
        if not (self.campaign_delimiter and self.ad_set_delimiter):
            errors.append("a delimiter is empty")
        try:
            ZoneInfo(self.timezone)
        except (ZoneInfoNotFoundError, ValueError):
            errors.append(f"there is no time zone {self.timezone!r}")
        return errors

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> ReportConfig:
        """Build a configuration from a mapping, such as parsed JSON."""
        entry_types = {
            "dimensions": Field,
            "metrics": Field,
            "conversions": Conversion,
            "regexp_filters": PatternFilter,
        }
        try:
            parsed_entries = {
                key: tuple(entry_type(**entry) for entry in settings.get(key) or ())
                for key, entry_type in entry_types.items()
            }
            return cls(**{**settings, **parsed_entries})
        except TypeError as error:
            raise ReportConfigError(
                f"Report {settings.get('name')}: {error}"
            ) from error

    @classmethod
    def from_file(cls, path: str | Path) -> ReportConfig:
        """Read a configuration from a JSON file."""
        try:
            return cls.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, json.JSONDecodeError) as error:
            raise ReportConfigError(f"Cannot read {path}: {error}") from error

    @classmethod
    def bundled(cls, name: str) -> ReportConfig:
        """Load a configuration from this package's `configs` folder."""
        text = (files(__package__) / "configs" / f"{name}.json").read_text(
            encoding="utf-8"
        )
        return cls.from_dict(json.loads(text))

    @property
    def chosen_dimensions(self) -> list[Field]:
        return _select_fields(self.dimensions)

    @property
    def chosen_metrics(self) -> list[Field]:
        return _select_fields(self.metrics)

    @property
    def fields(self) -> list[Field]:
        """The report's columns in output order."""
        return self.chosen_dimensions + self.chosen_metrics

    @property
    def events(self) -> dict[str, ActionEvent]:
        """The enabled action events to pivot, keyed by output column name."""
        flags = {"actions": self.actions, "action_values": self.action_values}
        return {
            f"{column}_{conversion.output_name}": ActionEvent(
                column, conversion.event_name
            )
            for column, enabled in flags.items()
            if enabled
            for conversion in self.conversions
        }


def _select_fields(fields: Sequence[Field]) -> list[Field]:
    """Return default fields followed by active fields, deduplicated by name."""
    selected: dict[str, Field] = {}
    for field in sorted(fields, key=lambda field: not field.default):
        if field.default or field.active:
            selected.setdefault(field.name, field)
    return list(selected.values())
