"""Parser for real-world user agents, driven by rules in the community `regexes.yaml` format.

A rule file has three ordered lists: browsers, operating systems and devices. In each list, the first rule whose
`regex` matches is applied. Fields come from that rule's replacement strings, where `$1` to `$9` refer to
capture groups. The form factor, touch and bot flags are derived from the three family names.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    split,
    when,
)

from devicebook.functions.text import sql_string_literal
from devicebook.parsing.common_agents import COMMON_RULES
from devicebook.parsing.patterns import first_match_sql, count_capture_groups
from devicebook.schema import AGENT

log = logging.getLogger(__name__)

OTHER = "Other"

# Replacement keys for each rule list, with the default used when a rule omits the key.
_REPLACEMENTS = {
    "user_agent_parsers": {
        "family_replacement": "$1",
        "v1_replacement": "$2",
        "v2_replacement": "$3",
        "v3_replacement": "$4",
    },
    "os_parsers": {
        "os_replacement": "$1",
        "os_v1_replacement": "$2",
        "os_v2_replacement": "$3",
        "os_v3_replacement": "$4",
    },
    "device_parsers": {
        "device_replacement": "$1",
        "brand_replacement": "",
        "model_replacement": "$1",
    },
}
# Delimits the matched rule's fields. Unicode reserves it for internal use, so it does not occur in user agents.
_SEPARATOR = "\uffff"

# Browser, OS and device families that determine the form factor or touch support on their own.
_PHONE_BROWSERS = (
    "Chrome Mobile",
    "Chrome Mobile iOS",
    "Chrome Mobile WebView",
    "IE Mobile",
    "Opera Mini",
    "Opera Mobile",
)
_PHONE_SYSTEMS = (
    "Bada",
    "Maemo",
    "Symbian OS",
    "Windows CE",
    "Windows Mobile",
    "Windows Phone",
)
_PHONE_OR_TABLET_SYSTEMS = ("Android", "BlackBerry OS", "Firefox OS")
_TOUCH_SYSTEMS = (
    "Android",
    "Firefox OS",
    "iOS",
    "MeeGo",
    "Windows CE",
    "Windows Mobile",
    "Windows Phone",
)
_PC_SYSTEMS = ("Chrome OS", "Solaris")
_PHONE_DEVICES = (
    "Generic Feature Phone",
    "Generic Smartphone",
    "iOS-Device",
    "iPhone",
    "iPod",
    "PlayStation Vita",
)
_TABLET_DEVICES = (
    "BlackBerry Playbook",
    "Dell Streak",
    "Galaxy Tab",
    "iPad",
    "Kindle",
    "Kindle Fire",
    "Kindle Fire HD",
    "Xoom",
)
_TOUCH_DEVICES = r"^Kindle Fire$|^BlackBerry (?:Playbook|95|99)"


class CommunityRules:
    """User agent parser for rule lists in the community format. Defaults to the bundled rules."""

    def __init__(
        self,
        spark: SparkSession,
        lists: Mapping[str, Sequence[Mapping[str, Any]]] = COMMON_RULES,
    ):
        self._fields = {
            name: _extract_first_match_fields(spark, lists.get(name, ()), defaults)
            for name, defaults in _REPLACEMENTS.items()
        }

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> CommunityRules:
        """Load rules from a local JSON or YAML file. YAML requires PyYAML."""
        text = Path(path).read_text(encoding="utf-8")
        if str(path).endswith(".json"):
            return cls(spark, json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                "reading YAML rules needs PyYAML; or convert the file to JSON"
            ) from error
        return cls(spark, yaml.safe_load(text))

    def parse(self, agents_df: DataFrame) -> DataFrame:
        """Add the parsed text fields and flags. An unmatched browser or OS defaults to 'Other'."""
        return (
            self.name(agents_df)
            .withColumns(_derive_device_flags())
            .drop("device_family")
        )

    def name(self, agents_df: DataFrame) -> DataFrame:
        """Add the parsed text fields, plus the `device_family` used to derive some of the flags."""
        browser_col, os_col, device_col = _REPLACEMENTS
        text_columns = {
            "browser_family": coalesce(_field(browser_col, 1), lit(OTHER)),
            "browser_version": _format_version(browser_col),
            "os_family": coalesce(_field(os_col, 1), lit(OTHER)),
            "os_version": _format_version(os_col),
            "device_family": coalesce(_field(device_col, 1), lit(OTHER)),
            "brand": _field(device_col, 2),
            "model": _field(device_col, 3),
        }
        return (
            agents_df.withColumns(self._fields)
            .withColumns(text_columns)
            .drop(*self._fields)
        )


def _extract_first_match_fields(
    spark: SparkSession,
    rules: Sequence[Mapping[str, Any]],
    replacements: Mapping[str, str],
) -> Column:
    """Return an array of the first matching rule's fields, starting at index 1, or null if no rule matches.

    A single `regexp_replace` produces all fields, so the matching pattern is evaluated only once more.
    """
    patterns = [
        ("(?iu)" if rule.get("regex_flag") == "i" else "") + rule["regex"]
        for rule in rules
    ]
    group_counts = count_capture_groups(spark, patterns)
    branches = []
    for rule, pattern in zip(rules, patterns, strict=True):
        if pattern not in group_counts:
            log.warning("Skipping the invalid pattern %s", pattern)
            continue
        fields = [
            _to_java_replacement(str(rule.get(key, default)), group_counts[pattern])
            for key, default in replacements.items()
        ]
        replacement = _SEPARATOR.join(["", *fields, ""])
        branches.append(
            (
                pattern,
                f"regexp_replace({AGENT}, {sql_string_literal(pattern)}, {sql_string_literal(replacement)})",
            )
        )
    return split(expr(first_match_sql(branches, sql_string_literal(None))), _SEPARATOR)


def _to_java_replacement(text: str, group_count: int) -> str:
    """Escape text for use as a Java regex replacement, dropping references to nonexistent capture groups."""

    def translate_token(match: re.Match[str]) -> str:
        if not match["group"]:
            return f"\\{match[0]}"
        return match[0] if int(match["group"]) <= group_count else ""

    return re.sub(r"\$(?P<group>[1-9])|[$\\0-9]", translate_token, text)


def _field(array_col: str, index: int) -> Column:
    return expr(f"nullif(trim({array_col}[{index}]), '')")


def _format_version(array_col: str) -> Column:
    """Join the non-empty version parts with dots, stripping leading zeros from numeric parts."""
    version = concat_ws(".", *[_field(array_col, index) for index in (2, 3, 4)])
    return regexp_replace(version, r"(?<![^.])0+(?=[0-9]+(?![^.]))", "")


def _derive_device_flags() -> dict[str, Column]:
    """Derive the form factor, touch and bot flags from the user agent and its parsed browser, OS and device."""
    agent, browser, os_family, device = map(
        col, (AGENT, "browser_family", "os_family", "device_family")
    )
    windows_version = when(os_family == "Windows", col("os_version")).otherwise("")
    is_tablet = (
        device.isin(*_TABLET_DEVICES)
        | windows_version.startswith("RT")
        | (
            (os_family == "Android")
            & ~agent.contains("Mobile Safari")
            & (browser != "Firefox Mobile")
        )
        | ((os_family == "Firefox OS") & ~browser.contains("Mobile"))
    )
    is_mobile = (
        browser.isin(*_PHONE_BROWSERS)
        | os_family.isin(*_PHONE_SYSTEMS)
        | device.isin(*_PHONE_DEVICES)
        | (os_family.isin(*_PHONE_OR_TABLET_SYSTEMS) & ~is_tablet)
        | ((device == "Spider") & browser.contains("Mobile"))
        | agent.rlike("Googlebot-Mobile|iPhone;|J2ME|MIDP|NokiaBrowser.*Mobile")
    )
    is_pc = (
        os_family.isin(*_PC_SYSTEMS)
        | agent.contains("Windows NT")
        | (windows_version == "ME")
        | ((os_family == "Mac OS X") & ~agent.contains("Silk"))
        | (agent.contains("X11") & agent.contains("Linux") & ~agent.contains("Maemo"))
    )
    has_touch = (
        os_family.isin(*_TOUCH_SYSTEMS)
        | device.rlike(_TOUCH_DEVICES)
        | windows_version.rlike("^(?:CE|RT)")
        | (windows_version.startswith("8") & agent.contains("Touch"))
    )
    is_bot = device == "Spider"
    return {
        "is_mobile": is_mobile,
        "is_tablet": is_tablet,
        "is_pc": is_pc,
        "is_touch_capable": has_touch,
        "is_bot": is_bot,
    }
