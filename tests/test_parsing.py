"""Tests for both user agent parsers and the keyword prefilter for their regex patterns."""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from devicebook.parsing import community
from devicebook.parsing.community import CommunityRules
from devicebook.parsing.patterns import regex_match_sql, keywords
from devicebook.parsing.records import to_lookup_rows
from devicebook.parsing.rules import RuleSet
from devicebook.plans import refresh, rules, shop
from devicebook.sources.datasets import SCHEMAS
from devicebook.sources.literals import create_literal_df
from tests import made_up
from tests.support import is_usable, read_input_rows, session_settings

_WEBKIT = "AppleWebKit/537.36 (KHTML, like Gecko)"
_IPHONE = "Mozilla/5.0 (iPhone; CPU iPhone OS 17_1_2 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko)"
_WINDOWS_CHROME = f"Mozilla/5.0 (Windows NT 10.0; Win64; x64) {_WEBKIT} Chrome/120.0.6099.71 Safari/537.36"

# Synthetic user agents in real-world formats, mapped to their expected pipe-delimited attributes.
REAL_WORLD_USER_AGENTS = {
    _WINDOWS_CHROME: "Chrome|120.0.6099|Windows|10|Unknown|Unknown|False|False|Desktop",
    f"{_WINDOWS_CHROME} Edg/120.0.2210.91": "Edge|120.0.2210|Windows|10|Unknown|Unknown|False|False|Desktop",
    f"{_WINDOWS_CHROME} OPR/105.0.0.0": "Opera|105.0.0|Windows|10|Unknown|Unknown|False|False|Desktop",
    "Mozilla/5.0 (Windows NT 6.3; Trident/7.0; Touch; rv:11.0) like Gecko": (
        "IE|11.0|Windows|8.1|Unknown|Unknown|True|False|Desktop"
    ),
    "Mozilla/5.0 (X11; Ubuntu; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0": (
        "Firefox|121.0|Ubuntu|Unknown|Unknown|Unknown|False|False|Desktop"
    ),
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 Version/17.2 Safari/605.1.15": (
        "Safari|17.2|Mac OS X|10.15.7|Apple|Mac|False|False|Desktop"
    ),
    f"Mozilla/5.0 (X11; CrOS x86_64 14541.0.0) {_WEBKIT} Chrome/119.0.0.0 Safari/537.36": (
        "Chrome|119.0.0|Chrome OS|14541.0.0|Unknown|Unknown|False|False|Desktop"
    ),
    f"{_IPHONE} Version/17.1 Mobile/15E148 Safari/604.1": (
        "Mobile Safari|17.1|iOS|17.1.2|Apple|iPhone|True|False|Mobile"
    ),
    f"{_IPHONE} CriOS/120.0.6099.119 Mobile/15E148 Safari/604.1": (
        "Chrome Mobile iOS|120.0.6099|iOS|17.1.2|Apple|iPhone|True|False|Mobile"
    ),
    f"{_IPHONE} Mobile/15E148 Instagram 312.0.1.19.124 (iPhone14,2; iOS 17_1_2; en_US)": (
        "Instagram|312.0.1|iOS|17.1.2|Apple|iPhone14,2|True|False|Mobile"
    ),
    "Mozilla/5.0 (iPad; CPU OS 16_6 like Mac OS X) AppleWebKit/605.1.15 Mobile/15E148": (
        "Mobile Safari UI/WKWebView|Unknown|iOS|16.6|Apple|iPad|True|False|Tablet"
    ),
    f"Mozilla/5.0 (Linux; Android 14; Pixel 8 Pro) {_WEBKIT} Chrome/120.0.0.0 Mobile Safari/537.36": (
        "Chrome Mobile|120.0.0|Android|14|Google|Pixel 8 Pro|True|False|Mobile"
    ),
    f"Mozilla/5.0 (Linux; Android 10; K) {_WEBKIT} Chrome/120.0.0.0 Mobile Safari/537.36": (
        "Chrome Mobile|120.0.0|Android|10|Generic_Android|K|True|False|Mobile"
    ),
    f"Mozilla/5.0 (Linux; Android 13; SAMSUNG SM-X700) {_WEBKIT} SamsungBrowser/23.0 Chrome/115.0.0.0 Safari/537.36": (
        "Samsung Internet|23.0|Android|13|Samsung|SM-X700|True|False|Tablet"
    ),
    "Mozilla/5.0 (Android 13; Mobile; rv:121.0) Gecko/121.0 Firefox/121.0": (
        "Firefox Mobile|121.0|Android|13|Generic|Smartphone|True|False|Mobile"
    ),
    "Mozilla/5.0 (compatible; bingbot/2.0; +https://search.example/)": (
        "bingbot|2.0|Other|Unknown|Spider|Desktop|False|True|Bot"
    ),
    f"Mozilla/5.0 (Linux; Android 6.0.1; Nexus 5X) {_WEBKIT} Chrome/120.0.0.0 Mobile Safari/537.36 (Googlebot/2.1)": (
        "Googlebot|2.1|Android|6.0.1|Spider|Smartphone|True|True|Mobile"
    ),
    "Opera/9.80 (Windows NT 6.1; WOW64) Presto/2.12.388 Version/12.18": (
        "Opera|12.18|Windows|7|Unknown|Unknown|False|False|Desktop"
    ),
    f"{_IPHONE} Mobile/15E148 [LinkedInApp]": "LinkedIn|Unknown|iOS|17.1.2|Apple|iPhone|True|False|Mobile",
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 (KHTML, like Gecko)": (
        "Apple Mail|605.1.15|Mac OS X|10.15.7|Apple|Mac|False|False|Desktop"
    ),
    f"Mozilla/5.0 (Linux; Android 12; Infinix X669 Build/SP1A; wv) {_WEBKIT} Version/4.0 Chrome/119.0 Mobile Safari": (
        "Chrome Mobile WebView|119.0|Android|12|Infinix|X669|True|False|Mobile"
    ),
    "Googlebot": "Googlebot|Unknown|Other|Unknown|Spider|Desktop|False|True|Bot",
    "Slackbot 1.0 (+https://chat.example/robots)": "Slackbot|1.0|Other|Unknown|Spider|Desktop|False|True|Bot",
    "ia_archiver (+https://archive.example/)": "ia_archiver|Unknown|Other|Unknown|Spider|Desktop|False|True|Bot",
    "Pingdom.com_bot_version_1.4_(https://up.example/)": "PingdomBot|1.4|Other|Unknown|Spider|Desktop|False|True|Bot",
    "Mozilla/5.0 (compatible; PetalBot;+https://search.example/petalbot)": (
        "PetalBot|Unknown|Other|Unknown|Spider|Desktop|False|True|Bot"
    ),
    f"Mozilla/5.0 (Linux; Android 10; CUBOT X30) {_WEBKIT} Chrome/120.0.0.0 Mobile Safari/537.36": (
        "Chrome Mobile|120.0.0|Android|10|Cubot|X30|True|False|Mobile"
    ),
    f"Mozilla/5.0 (Linux; Android 11; Cubot 7) {_WEBKIT} Chrome/120.0.0.0 Mobile Safari/537.36 OPR/79.1": (
        "Opera Mobile|79.1|Android|11|Cubot|7|True|False|Mobile"
    ),
    "Mozilla/5.0 (Mobile; rv:26.0) Gecko/26.0 Firefox/26.0": (
        "Firefox Mobile|26.0|Firefox OS|Unknown|Generic|Smartphone|True|False|Mobile"
    ),
    "Mozilla/5.0 (PlayBook; U; RIM Tablet OS 2.1.0; en-US) AppleWebKit/536.2+ Version/7.2.1.0 Safari/536.2+": (
        "BlackBerry WebKit|7.2.1|BlackBerry Tablet OS|2.1.0|BlackBerry|Playbook|True|False|Tablet"
    ),
    "Mozilla/5.0 (BlackBerry; U; BlackBerry 9900; en) AppleWebKit/534.11+ Version/7.1.0.346 Mobile Safari/534.11+": (
        "BlackBerry WebKit|7.1.0|BlackBerry OS|Unknown|BlackBerry|9900|True|False|Mobile"
    ),
    "Mozilla/5.0 (SAMSUNG; SAMSUNG-GT-S8500/S8500XXJL2; U; Bada/1.2; en-us) AppleWebKit/533.1 Dolfin/2.2 Mobile": (
        "Dolfin|2.2|Bada|1.2|Samsung|GT-S8500|False|False|Mobile"
    ),
    "Mozilla/5.0 (X11; U; Linux armv7l; rv:1.9.2) Gecko/20100723 Firefox/3.5 Maemo Browser 1.7.4 RX-51 N900": (
        "Maemo Browser|1.7.4|Maemo|Unknown|Generic|Smartphone|False|False|Mobile"
    ),
    "Mozilla/5.0 (MeeGo; NokiaN9) AppleWebKit/534.13 NokiaBrowser/8.5.0 Mobile Safari/534.13": (
        "Nokia Browser|8.5.0|MeeGo|Unknown|Nokia|N9|True|False|Mobile"
    ),
    "Mozilla/5.0 (Symbian/3; Series60/5.3 NokiaE7-00/111.040) AppleWebKit/535.1 NokiaBrowser/8.3.1 Mobile": (
        "Nokia Browser|8.3.1|Symbian OS|Unknown|Nokia|E7-00|False|False|Mobile"
    ),
    "Mozilla/4.0 (compatible; MSIE 6.0; Windows CE; IEMobile 7.11)": (
        "IE Mobile|7.11|Windows CE|Unknown|Generic|Smartphone|True|False|Mobile"
    ),
    "Opera/9.80 (Windows Mobile; WCE; Opera Mobi/WMD-50433; U; en) Presto/2.4.13 Version/10.00": (
        "Opera Mobile|10.0|Windows Mobile|Unknown|Generic|Smartphone|True|False|Mobile"
    ),
    "Mozilla/5.0 (compatible; MSIE 10.0; Windows Phone 8.0; Trident/6.0; IEMobile/10.0; ARM; Touch)": (
        "IE Mobile|10.0|Windows Phone|8.0|Generic|Smartphone|True|False|Mobile"
    ),
    "Opera/9.80 (J2ME/MIDP; Opera Mini/4.2.14912/870; U; en) Presto/2.4.15": (
        "Opera Mini|4.2.14912|Other|Unknown|Generic|Feature Phone|False|False|Mobile"
    ),
    "Mozilla/5.0 (iPod touch; CPU iPhone OS 15_7 like Mac OS X) AppleWebKit/605.1.15 Version/15.6 Safari/604.1": (
        "Mobile Safari|15.6|iOS|15.7|Apple|iPod|True|False|Mobile"
    ),
    f"{_IPHONE} Mobile/15E148 MicroMessenger/8.0.44": "WeChat|8.0.44|iOS|17.1.2|Apple|iPhone|True|False|Mobile",
    f"Mozilla/5.0 (Linux; Android 13; XQ-CT54) {_WEBKIT} Chrome/120.0.0.0 Mobile Safari/537.36 OPT/2.9": (
        "Opera Touch|2.9|Android|13|Sony|XQ-CT54|True|False|Mobile"
    ),
    f"Mozilla/5.0 (Web0S; Linux/SmartTV) {_WEBKIT} Chrome/87.0.4280.88 Safari/537.36": (
        "Chrome|87.0.4280|Web0S|Unknown|Unknown|Unknown|False|False|Unknown"
    ),
    "Microsoft Office/16.0 (Windows NT 10.0; Microsoft Outlook 16.0.17029; Pro)": (
        "Outlook|Unknown|Windows|10|Unknown|Unknown|False|False|Desktop"
    ),
    "Java/17.0.9": "Java|17.0.9|Other|Unknown|Unknown|Unknown|False|False|Unknown",
    "Shop/3.1 CFNetwork/1485 Darwin/23.1.0": "Shop|3.1|iOS|Unknown|Apple|iOS-Device|True|False|Mobile",
    "Mozilla/5.0 (PlayStation Vita 3.61) AppleWebKit/537.73 (KHTML, like Gecko) Silk/3.2": (
        "Amazon Silk|3.2|Other|Unknown|Sony|PlayStation Vita|False|False|Mobile"
    ),
    "Mozilla/5.0 (X11; SunOS i86pc; rv:102.0) Gecko/20100101 Firefox/102.0": (
        "Firefox|102.0|Solaris|Unknown|Unknown|Unknown|False|False|Desktop"
    ),
    "Mozilla/5.0 (Linux; U; en-US) AppleWebKit/528.5+ Version/4.0 Kindle/3.0 (screen 600x800; rotate)": (
        "Kindle|3.0|Kindle|3.0|Amazon|Kindle|False|False|Tablet"
    ),
    **{
        f"Mozilla/5.0 (Linux; U; Android 4.0; en-us; {token} Build/IML74K) {_WEBKIT} Version/4.0 Safari/534.30": (
            f"Android|4.0|Android|4.0|{device}|True|False|Tablet"
        )
        for token, device in {
            "Dell Streak 7": "Dell|Streak",
            "Galaxy Tab": "Samsung|Galaxy Tab",
            "Kindle Fire": "Amazon|Kindle Fire",
            "KFTT": 'Amazon|Kindle Fire HD 7"',
            "Xoom": "Motorola|Xoom",
        }.items()
    },
    **{
        f"Mozilla/5.0 (Linux; Android 12; {token}) {_WEBKIT} Chrome/120.0.0.0 Mobile Safari/537.36": (
            f"Chrome Mobile|120.0.0|Android|12|{device}|True|False|Mobile"
        )
        for token, device in {
            "2201117TY": "XiaoMi|2201117TY",
            "FP4": "Fairphone|FP4",
            "HUAWEI P30": "Huawei|P30",
            "itel A661L": "itel|A661L",
            "LE2123": "OnePlus|LE2123",
            "LM-Q720": "LG|LM-Q720",
            "M2101K6G": "XiaoMi|M2101K6G",
            "motorola edge (2022)": "Motorola|edge (2022)",
            "Nexus S": "Samsung|Nexus S",
            "SAMSUNG-SGH-I337": "Samsung|SGH-I337",
            "TCL 30": "TCL|30",
            "V2111": "vivo|V2111",
            "XT1650": "Motorola|XT1650",
        }.items()
    },
    f"Mozilla/5.0 (Linux; Android 14; Pixel 8; wv) {_WEBKIT} Chrome/120.0.0.0 Mobile Safari/537.36": (
        "Chrome Mobile WebView|120.0.0|Android|14|Google|Pixel 8|True|False|Mobile"
    ),
    f"{_IPHONE} Version/17.1 Mobile/15E148 Safari/604.1 Ddg/17.1": (
        "DuckDuckGo Mobile|17.1|iOS|17.1.2|Apple|iPhone|True|False|Mobile"
    ),
    f"{_IPHONE} Version/17.1 Mobile/15E148 Safari/604.1 OPX/2.1.0": (
        "Opera GX|2.1.0|iOS|17.1.2|Apple|iPhone|True|False|Mobile"
    ),
    "Sogou web spider/4.0": "Sogou web spider|4.0|Other|Unknown|Spider|Desktop|False|True|Bot",
    "Mozilla/5.0 (compatible; Yeti/1.1)": "Yeti|1.1|Other|Unknown|Spider|Desktop|False|True|Bot",
    "curl/8.04.0": "curl|8.4.0|Other|Unknown|Unknown|Unknown|False|False|Unknown",
    "-": "Other|Unknown|Other|Unknown|Unknown|Unknown|False|False|Unknown",
}


def parse_attributes(spark, parser, agents):
    df = to_lookup_rows(
        parser.parse(
            create_literal_df(
                spark, [(agent,) for agent in agents], "user_agent string"
            )
        )
    )
    return {row[0]: "|".join(map(str, row[1:])) for row in df.collect()}


def test_bundled_rules_produce_every_family_used_for_classification(spark):
    agents_df = create_literal_df(
        spark, [(agent,) for agent in REAL_WORLD_USER_AGENTS], "user_agent string"
    )
    families_df = (
        CommunityRules(spark)
        .name(agents_df)
        .select("browser_family", "os_family", "device_family")
    )
    browsers, systems, devices = map(set, zip(*families_df.collect()))
    for suffix, actual in (
        ("_BROWSERS", browsers),
        ("_SYSTEMS", systems),
        ("_DEVICES", devices),
    ):
        lists = [
            names
            for key, names in vars(community).items()
            if key.endswith(suffix) and isinstance(names, tuple)
        ]
        assert lists and set().union(*lists) - actual == set()


def test_rules_resolve_by_priority_then_id_and_flags_by_precedence(spark, awkward_dir):
    expected = {
        "Wren/2.5 Wren/9 (Moor)": "Wren|2.5|Moor|Unknown|Unknown|Unknown|False|False|Desktop",
        "Wren/1 Lark/9_1 (Moor 8; Slab_3)": 'Lark\'s "own" \\ ${browser}|9.1|Moor|8|Slabs|Slab_3|True|False|Tablet',
        "Seekbot/2 (Phone; Fen OS 17_10)": "Unknown|Unknown|Fen|17.10|Unknown|Unknown|True|True|Mobile",
        "Seekbot/3": "Unknown|Unknown|Unknown|Unknown|Unknown|Unknown|False|True|Bot",
        "wren/1 (Moor 7; \u00a0)": "Unknown|Unknown|Moor|7|Unknown|Unknown|False|False|Desktop",
    }
    assert parse_attributes(spark, shop.rules(spark, awkward_dir), expected) == expected


def test_patterns_use_java_regex_syntax_and_invalid_patterns_never_match(
    spark, tmp_path
):
    patterns = ["Wren/(", "a)(b", "(?P<python>Wren)", r"(?<java>\p{Upper})ren\Q/"]
    rule_rows = [
        {"rule_id": i, "kind": "browser", "priority": 1, "pattern": regex}
        for i, regex in enumerate(patterns)
    ]
    input_dir = made_up.write_input_tables(
        tmp_path, agent_rules=rule_rows, page_hits=[made_up.hit(1, "Wren/( ab", None)]
    )
    [match] = rules.agent_rule_matches(spark, input_dir).collect()
    assert (match.browser_rule_id, match.browser_version) == (3, "W")
    assert [
        row.status for row in sorted(rules.rule_usage(spark, input_dir).collect())
    ] == ["unused"] * 3 + ["live"]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (r"[Bb]ot/", ["ot/"]),
        (r"; (Slab [^;)]*?)(?: Build/|[;)])", ["Slab "]),
        (r"\((?:Phone|Slab_\d+);", ["Phone", "Slab_"]),
        (r"(?<!Longer word)Wrens?", ["Wren"]),
        (r"Wren|\d", []),
        (r"(?i)wren", []),
    ],
)
def test_keywords_are_longest_required_literals(pattern, expected):
    assert keywords(pattern) == expected


def _compound_patterns(parts):
    prefix = st.sampled_from(["(", "(?:", "(?=", "(?!"])
    quantifier = st.sampled_from(["", "", "?", "*", "+", "{0,2}"])
    sequences = st.lists(parts, max_size=3)
    return (
        sequences.map("".join)
        | sequences.map("|".join)
        | st.builds("{}{}){}".format, prefix, parts, quantifier)
    )


_ATOMS = st.sampled_from(
    ["a", "b", "ab", "ba?", "a*b", r"\.", r"\(", ".", "[a|]", "[^)]", r"\w", "^", "$"]
)


@settings(max_examples=2_000, deadline=None, derandomize=True, database=None)
@given(
    st.recursive(_ATOMS, _compound_patterns, max_leaves=6),
    st.lists(st.text("ab.(", max_size=5), min_size=10),
)
def test_keyword_prefilter_has_no_false_negatives(pattern, texts):
    for text in filter(re.compile(pattern).search, texts):
        assert any(keyword in text for keyword in keywords(pattern) or [""])


def test_keyword_prefilter_has_no_false_negatives_for_java_only_syntax(spark):
    patterns = [
        r"(?i)WREN",
        r"(?x) W r e n",
        r"[x[W]y]ren",
        r"[A-Z&&[^x]]ren",
        r"[^]xyz]ren",
        r"\QWren\E/",
        r"\x57ren",
        r"\u0057ren",
        r"\p{Lu}ren",
        r"M(o)\1r",
        r"(?<name>W)(?>re)n",
        r"it's|\$\{x}|Wren",
        "\\\\?\n?Wren",
    ]
    agent_df = create_literal_df(spark, [("Wren/1 (Moor)",)], "user_agent string")
    assert all(
        agent_df.select(
            *[expr(regex_match_sql(pattern)) for pattern in patterns]
        ).first()
    )


def test_large_rule_set_compiles(spark):
    rules_df = spark.range(1000).selectExpr(
        "id", "'browser'", "int(id)", "concat('^App', id, '/([0-9]+)')", "string(id)"
    )
    parser = RuleSet.load(
        rules_df.toDF(
            *[column.split()[0] for column in SCHEMAS["agent_rules"].split(",")]
        )
    )
    assert parse_attributes(spark, parser, ["App999/7"])["App999/7"].startswith(
        "999|7|"
    )


def test_bundled_rules_compile_without_codegen_fallback(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.codegen.fallback": "false"}):
        assert refresh.agent_parse_community_rules(spark, awkward_dir).collect()


def test_bundled_rules_parse_common_real_world_agents(spark):
    assert (
        parse_attributes(spark, CommunityRules(spark), REAL_WORLD_USER_AGENTS)
        == REAL_WORLD_USER_AGENTS
    )


@pytest.mark.parametrize("suffix", ["json", "yaml"])
def test_applies_community_rules_loaded_from_file(spark, tmp_path, suffix):
    dump = pytest.importorskip("yaml").safe_dump if suffix == "yaml" else json.dumps
    rule_config = {
        "user_agent_parsers": [
            {"regex": "broken("},
            {
                "regex": r"(Wren)Beta/(\d+)",
                "family_replacement": "$1 (beta)",
                "v2_replacement": "b",
            },
            {"regex": r"(Lark)", "family_replacement": "$10 \\ $ $9!"},
            {"regex": r"(Wren)/(\d+)\.(\d+)(?:\.(\d+)|)"},
        ],
        "os_parsers": [
            {
                "regex": r"(\d+) Moor",
                "os_replacement": "Moor",
                "os_v1_replacement": "$1",
            }
        ],
        "device_parsers": [
            {
                "regex": r"; (slab)(\d*)",
                "regex_flag": "i",
                "brand_replacement": "Slabs",
                "model_replacement": "$1 $2",
            }
        ],
    }
    path = tmp_path / f"rules.{suffix}"
    path.write_text(dump(rule_config))
    expected = {
        "WrenBeta/3 (7 Moor; SLAB)": "Wren (beta)|3.b|Moor|7|Slabs|SLAB|False|False|Unknown",
        "Lark Lark": "Lark0 \\ $ !|Unknown|Other|Unknown|Unknown|Unknown|False|False|Unknown",
        "Wren/1.2 (x; Slab4)": "Wren|1.2|Other|Unknown|Slabs|Slab 4|False|False|Unknown",
    }
    assert (
        parse_attributes(spark, CommunityRules.from_file(spark, str(path)), expected)
        == expected
    )


def test_community_parser_returns_one_complete_row_per_agent(spark, data_dir):
    rows = refresh.agent_parse_community_rules(spark, data_dir).collect()
    agents = {
        row["user_agent"]
        for row in read_input_rows(data_dir, "page_hits")
        if is_usable(row["user_agent"])
    }
    assert sorted(row.user_agent for row in rows) == sorted(agents)
    assert all(None not in row[:-1] for row in rows)
