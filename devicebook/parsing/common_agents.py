"""Parsing rules for common browsers, operating systems, devices and crawlers, using the community's family names.

This is the default rule set for `CommunityRules`. To cover the long tail, load the full community file instead.
"""

from __future__ import annotations

_VERSION = r"(\d+)(?:\.(\d+))?(?:\.(\d+))?"
_APPLE_VERSION = r"(\d+)[_.](\d+)(?:[_.](\d+))?"
_MODEL_END = r"(?: Build|[;)])"
# Common crawler name suffixes. Excludes Cubot, which is a phone brand.
_CRAWLER = r"(?:(?<![Cc][Uu])(?:[Bb]ot|BOT)|[Cc]rawler|[Ss]pider|[Ss]craper|[Aa]rchiver|[Ii]ndexer)(?![A-Za-z])"
# Crawlers, link previewers and monitors whose names lack those suffixes.
_OTHER_CRAWLERS = (
    "BingPreview|ChatGPT-User|Feedfetcher-Google|Feedly|Google-InspectionTool|GoogleOther|heritrix|Mediapartners-Google"
    "|meta-externalagent|NewRelicPinger|Nutch|Qwantify|Scrapy|Site24x7|StatusCake|Teoma|Yahoo! Slurp"
    "|Yandex(?:Images|Metrika)|Yeti(?=/)"
)
_SPIDER = f"{_CRAWLER}|{_OTHER_CRAWLERS}|facebookexternalhit|^WhatsApp"


def _browser_rule(token: str, family: str = "$1", then: str = "") -> dict[str, str]:
    return {"regex": f"({token})[/ ]{_VERSION}{then}", "family_replacement": family}


def _unversioned_browser_rule(token: str, family: str = "$1") -> dict[str, str]:
    return {"regex": f"({token})", "family_replacement": family}


def _crawler_rule(token: str, family: str = "$1") -> dict[str, str]:
    return {"regex": f"({token})(?:[/ _]v?{_VERSION})?", "family_replacement": family}


def _os_rule(regex: str, family: str = "$1", *version_parts: str) -> dict[str, str]:
    replacements = {
        f"os_v{index}_replacement": part
        for index, part in enumerate(version_parts, start=1)
    }
    return {"regex": regex, "os_replacement": family, **replacements}


def _device_rule(
    regex: str, brand: str, family: str = "$1", model: str = "$1"
) -> dict[str, str]:
    return {
        "regex": regex,
        "device_replacement": family,
        "brand_replacement": brand,
        "model_replacement": model,
    }


def _handset_rule(
    model: str, brand: str, family: str = "$1", prefix: str = ""
) -> dict[str, str]:
    return _device_rule(f"; {prefix}((?:{model})[^;)/]*?){_MODEL_END}", brand, family)


# User agents also list the engines a browser is built on, so more specific rules must come first.
_BROWSERS = [
    _crawler_rule("(?:Googlebot|Slackbot)(?:-[A-Za-z]+)?|AdsBot-Google(?:-Mobile)?"),
    _crawler_rule("facebookexternalhit", "FacebookBot"),
    _crawler_rule(r"Pingdom\.com_bot(?:_version)?", "PingdomBot"),
    _crawler_rule(_OTHER_CRAWLERS),
    _crawler_rule(r"Screaming Frog SEO Spider|Sogou \w+ [Ss]pider"),
    # Match versioned names first, since a crawler's help page URL often ends in 'bot' too.
    _browser_rule(rf"\b[A-Za-z0-9][\w.-]{{0,50}}{_CRAWLER}"),
    _unversioned_browser_rule(rf"(?<![\w./-])[A-Za-z0-9][\w.-]{{0,50}}{_CRAWLER}"),
    _browser_rule("HeadlessChrome|PhantomJS|Electron"),
    _browser_rule("FBAV", "Facebook"),
    _unversioned_browser_rule("FBAN/|FB_IAB/", "Facebook"),
    _unversioned_browser_rule("LinkedInApp", "LinkedIn"),
    _unversioned_browser_rule("Twitter for iP|TwitterAndroid", "Twitter"),
    _browser_rule("Instagram|Snapchat|Pinterest|WhatsApp"),
    _browser_rule("Line", "LINE"),
    _browser_rule("MicroMessenger", "WeChat"),
    _unversioned_browser_rule("musical_ly|BytedanceWebview", "TikTok"),
    _browser_rule("Flipboard|Spotify|iTunes"),
    _unversioned_browser_rule("Microsoft Outlook", "Outlook"),
    _browser_rule("baiduboxapp", "Baidu Explorer"),
    _browser_rule("GSA", "Google"),
    _browser_rule("EdgA|EdgiOS", "Edge Mobile"),
    _browser_rule("Edge?", "Edge"),
    _browser_rule("OculusBrowser", "Oculus Browser"),
    _browser_rule("Opera Mini"),
    _browser_rule(r"Mobile Safari/\S+ OPR", "Opera Mobile"),
    _browser_rule("Opera Mobi.* Version", "Opera Mobile"),
    _browser_rule(r"OPR|Opera/9\.80.* Version", "Opera"),
    _browser_rule("OPT", "Opera Touch"),
    _browser_rule("OPX", "Opera GX"),
    _browser_rule("Opera"),
    _browser_rule("Focus|Klar", "Firefox Focus"),
    _browser_rule(
        "Maxthon|Puffin|HeyTapBrowser|VivoBrowser|Midori|Falkon|Iceweasel|Camino|Lynx|Dillo"
    ),
    _browser_rule("Netscape6?|Navigator", "Netscape"),
    _browser_rule("NokiaBrowser", "Nokia Browser"),
    _browser_rule("Dolfin|Maemo Browser|NetFront|Kindle"),
    _browser_rule("HuaweiBrowser", "Huawei Browser"),
    _browser_rule("MQQBrowser", "QQ Browser Mobile"),
    _browser_rule("QQBrowser", "QQ Browser"),
    _browser_rule("Mobile.* (?:DuckDuckGo|Ddg)", "DuckDuckGo Mobile"),
    _browser_rule("DuckDuckGo|Ddg", "DuckDuckGo"),
    _browser_rule("coc_coc_browser", "Coc Coc"),
    _browser_rule("PaleMoon", "Pale Moon"),
    _browser_rule("SamsungBrowser", "Samsung Internet"),
    _browser_rule("YaBrowser", "Yandex Browser"),
    _browser_rule("UCBrowser", "UC Browser"),
    _browser_rule("Silk", "Amazon Silk"),
    _browser_rule(
        "MiuiBrowser|Vivaldi|Brave|Whale|Chromium|SeaMonkey|Thunderbird|Waterfox|Epiphany|Konqueror"
    ),
    _browser_rule("CriOS", "Chrome Mobile iOS"),
    _browser_rule("FxiOS", "Firefox iOS"),
    _browser_rule(r"(?:Mobile|Tablet); rv:\S+ Gecko/\S+ Firefox", "Firefox Mobile"),
    _browser_rule("Firefox"),
    _browser_rule("IEMobile", "IE Mobile"),
    _browser_rule(r"Version/\S+ Chrome|; wv\).* Chrome", "Chrome Mobile WebView"),
    _browser_rule("Chrome", "Chrome Mobile", then=r"\S* Mobile"),
    _browser_rule("Chrome"),
    _browser_rule(r"\(iP(?:hone|ad|od).* Version", "Mobile Safari", then=".* Safari"),
    _unversioned_browser_rule(
        r"\(iP(?:hone|ad|od).* AppleWebKit", "Mobile Safari UI/WKWebView"
    ),
    _browser_rule("(?:BB10|BlackBerry|PlayBook);.* Version", "BlackBerry WebKit"),
    _browser_rule("Android", then=".* Safari"),
    _browser_rule("Version", "Safari", then=".* Safari/"),
    _browser_rule(
        "Macintosh.* AppleWebKit", "Apple Mail", then=r" \(KHTML, like Gecko\)$"
    ),
    _browser_rule("MSIE", "IE"),
    {"regex": r"(Trident)/7\.0.*rv:(\d+)\.(\d+)", "family_replacement": "IE"},
    _browser_rule("python-requests", "Python Requests"),
    _browser_rule(
        "curl|Wget|okhttp|Go-http-client|Python-urllib|Apache-HttpClient|PostmanRuntime|axios|Scrapy"
    ),
    _browser_rule("aiohttp", "Python aiohttp"),
    _browser_rule("^(?:Java|libwww-perl|GuzzleHttp|node-fetch|Dart|HTTPie|RestSharp)"),
    _browser_rule("^[^/]{1,100}", then=r"\S* CFNetwork"),
    _browser_rule("Android"),
]

# Maps each Windows NT version to its release name.
_WINDOWS_RELEASES = {
    "5.0": "2000",
    "5.1": "XP",
    "6.0": "Vista",
    "6.1": "7",
    "6.2": "8",
    "6.3": "8.1",
    "10.0": "10",
}

_SYSTEMS = [
    _os_rule(f"(Windows Phone)(?: OS)? {_VERSION}"),
    _os_rule("(Windows Mobile)"),
    _os_rule("(Windows CE)"),
    _os_rule(r"(Windows) NT 6\.[23]; ARM;", "$1", "RT"),
    *[
        _os_rule(rf"(Windows) NT \Q{nt}\E", "$1", *release.split("."))
        for nt, release in _WINDOWS_RELEASES.items()
    ],
    _os_rule("(Windows)(?: (95|98|ME))?"),
    _os_rule(f"(CrKey)(?:/{_VERSION})?", "Chromecast"),
    _os_rule(f"(HarmonyOS|OpenHarmony)(?: {_VERSION})?", "HarmonyOS"),
    _os_rule(f"(tvOS|watchOS|Sailfish)[ /]{_VERSION}"),
    _os_rule(f"(Roku)/DVP-{_VERSION}"),
    _os_rule("(Web0S|Fuchsia|Haiku)"),
    _os_rule(f"(Android)(?:[ /]{_VERSION})?"),
    _os_rule(f"(iPhone OS|CPU OS|iOS|iPadOS)[ /]{_APPLE_VERSION}", "iOS"),
    _os_rule("iPhone|iPad|iPod", "iOS"),
    _os_rule(f"(Mac OS X)(?: {_APPLE_VERSION})?"),
    _os_rule(r"CFNetwork/\S+ Darwin/\S+ \((?:x86_64|arm64)\)", "Mac OS X"),
    _os_rule(r"CFNetwork/\S+ Darwin/", "iOS"),
    _os_rule(rf"(CrOS) \w+ {_VERSION}", "Chrome OS"),
    _os_rule(f"(RIM Tablet OS) {_VERSION}", "BlackBerry Tablet OS"),
    _os_rule("BlackBerry|BB10", "BlackBerry OS"),
    _os_rule("Symbian", "Symbian OS"),
    _os_rule(f"(KAIOS)/{_VERSION}", "KaiOS"),
    _os_rule(r"\((?:Mobile|Tablet);[^)]*rv:\S+ Gecko/\S+ Firefox/", "Firefox OS"),
    _os_rule(f"(Bada|Kindle|webOS)/{_VERSION}"),
    _os_rule("(Maemo|MeeGo)"),
    _os_rule("SunOS", "Solaris"),
    _os_rule(f"(Tizen|Ubuntu|Fedora|Debian|FreeBSD|OpenBSD|NetBSD)(?:[ /]{_VERSION})?"),
    _os_rule(
        "(Linux Mint|Arch Linux|CentOS|Gentoo|Kubuntu|Mageia|openSUSE|Red Hat|Slackware)"
    ),
    _os_rule("(Linux)"),
]

_DEVICES = [
    _device_rule(
        f"(?:iPhone|Mobile Safari).*(?:{_SPIDER})",
        "Spider",
        family="Spider",
        model="Smartphone",
    ),
    _device_rule(_SPIDER, "Spider", family="Spider", model="Desktop"),
    _device_rule(r"\b(iP(?:hone|ad|od)\d+,\d+)", "Apple"),
    _device_rule(r"\((iPhone|iPad|iPod)", "Apple"),
    _device_rule("(Mac)intosh", "Apple"),
    _device_rule("(AppleTV)", "Apple"),
    _device_rule(
        r"CFNetwork/\S+ Darwin/\S+ \((?:x86_64|arm64)\)",
        "Apple",
        family="Mac",
        model="Mac",
    ),
    _device_rule(
        r"CFNetwork/\S+ Darwin/", "Apple", family="iOS-Device", model="iOS-Device"
    ),
    _device_rule(f"; (Galaxy Tab){_MODEL_END}", "Samsung"),
    _device_rule("; Dell (Streak)", "Dell", "Dell $1"),
    _device_rule("; (Xoom)", "Motorola"),
    _handset_rule(
        "SM-|GT-|SC-0|SCH-|SGH-|SHV-|SPH-|Galaxy ",
        "Samsung",
        "Samsung $1",
        prefix="(?:SAMSUNG[ -])?",
    ),
    _handset_rule("Pixel", "Google"),
    _handset_rule("Nexus [45]", "LG"),
    _handset_rule("Nexus 6P", "Huawei"),
    _handset_rule("Nexus 6", "Motorola"),
    _handset_rule("Nexus 7", "Asus", "Asus $1"),
    _handset_rule("Nexus 9", "HTC"),
    _handset_rule("Nexus (?:10|S)", "Samsung", "Samsung $1"),
    _handset_rule(
        r"Redmi|POCO|Mi |MI |M[12]\d{3}[A-Z]\d|2\d{3}[0-9A-Z]{4,6}[A-Z]\b",
        "XiaoMi",
        "XiaoMi $1",
    ),
    _handset_rule(
        "[A-Z]{3}-(?:L|AL|TL|W)", "Huawei", "Huawei $1", prefix="(?:HUAWEI )?"
    ),
    _handset_rule(r"\w", "Huawei", "Huawei $1", prefix="HUAWEI[ _]"),
    _handset_rule(
        r"ONEPLUS |(?:AC|GM|HD|IN|KB|LE|NE)[12]\d{3}\b", "OnePlus", "OnePlus $1"
    ),
    _handset_rule("CPH", "Oppo", "Oppo $1"),
    _handset_rule("RMX", "realme", "realme $1"),
    _handset_rule("Xperia|XQ-|SO-0", "Sony"),
    _handset_rule(r"\w", "ZTE", "ZTE $1", prefix="ZTE[ _-]"),
    _handset_rule(r"\w", "Meizu", "Meizu $1", prefix="(?:MEIZU|Meizu)[ _]"),
    _handset_rule(r"\w", "Alcatel", "Alcatel $1", prefix="(?:ALCATEL|Alcatel)[ _]"),
    _handset_rule("Lumia", "Nokia", prefix="(?:NOKIA|Microsoft); "),
    _handset_rule(r"\w", "vivo", "vivo $1", prefix="vivo "),
    _handset_rule(r"V[12]\d{3}[A-Z]{0,2}\b", "vivo", "vivo $1"),
    _handset_rule(r"\w", "Lenovo", "Lenovo $1", prefix="Lenovo "),
    _handset_rule(r"\w", "Nokia", "Nokia $1", prefix="Nokia "),
    _handset_rule(r"\w", "LG", "LG $1", prefix="LG-"),
    _handset_rule("LM-[A-Z]", "LG"),
    _handset_rule(r"\w", "HTC", "HTC $1", prefix="HTC[ _]"),
    _handset_rule(r"\w", "Asus", "Asus $1", prefix="ASUS[ _]"),
    _handset_rule(r"\w", "Infinix", "Infinix $1", prefix="Infinix "),
    _handset_rule(r"\w", "Tecno", "Tecno $1", prefix="TECNO "),
    _handset_rule(r"\w", "itel", "itel $1", prefix="itel[ _]"),
    _handset_rule(r"\w", "TCL", "TCL $1", prefix="TCL[ _]"),
    _handset_rule(r"FP\d\b", "Fairphone"),
    _handset_rule(r"XT\d{3,4}", "Motorola"),
    _handset_rule(r"\w", "Cubot", "Cubot $1", prefix="(?:CUBOT|Cubot)[ _]"),
    _device_rule(
        "PlayBook", "BlackBerry", family="BlackBerry Playbook", model="Playbook"
    ),
    _device_rule(r"(?:BB10; |BlackBerry ?)(\w+)", "BlackBerry", "BlackBerry $1"),
    _device_rule(
        r"; [Mm]oto(?:rola)? ([^;/]+?)(?: Build|;|\) AppleWebKit)",
        "Motorola",
        "Motorola $1",
    ),
    _device_rule(
        "; (?:KFOT|Kindle Fire)[ ;)]",
        "Amazon",
        family="Kindle Fire",
        model="Kindle Fire",
    ),
    _device_rule(
        "; KFTT[ ;)]", "Amazon", family="Kindle Fire HD", model='Kindle Fire HD 7"'
    ),
    _device_rule(
        "; KF[A-Z]{2,6}[ ;)]|Kindle/", "Amazon", family="Kindle", model="Kindle"
    ),
    _device_rule(r"(PlayStation (?:\d|Vita))", "Sony"),
    _device_rule("Nintendo (Switch|WiiU|Wii|3DS)", "Nintendo", "Nintendo $1"),
    _device_rule("; (Xbox (?:One|Series [SX]))", "Microsoft"),
    _device_rule(
        r"(?:Android[^;]*; |\()Mobile;",
        "Generic",
        family="Generic Smartphone",
        model="Smartphone",
    ),
    _device_rule(
        r"(?:Android[^;]*; |\()Tablet;",
        "Generic",
        family="Generic Tablet",
        model="Tablet",
    ),
    _device_rule(
        rf"Android [^;]+; (?:[a-z]{{2}}[-_][A-Za-z]{{2}}; )?([^;)]+?){_MODEL_END}",
        "Generic_Android",
    ),
    _device_rule(r"SAMSUNG[; -]+((?:GT|SGH)-\w+)", "Samsung", "Samsung $1"),
    _device_rule(r"Nokia ?((?!Browser)[A-Z0-9][\w-]*)", "Nokia", "Nokia $1"),
    _device_rule(
        "Bada/|Maemo|Symbian|Windows (?:CE|Mobile|Phone)",
        "Generic",
        "Generic Smartphone",
        "Smartphone",
    ),
    _device_rule(
        "J2ME|MIDP|NetFront",
        "Generic",
        family="Generic Feature Phone",
        model="Feature Phone",
    ),
]

COMMON_RULES = {
    "user_agent_parsers": _BROWSERS,
    "os_parsers": _SYSTEMS,
    "device_parsers": _DEVICES,
}
