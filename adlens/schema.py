"""The ad log's fixed record layout and the coded values the jobs rely on.

Everything that must be declared exactly once lives here as data: the 85
positional columns of a log line, the device-identifier priority with its
prefixes, and the device tag codes.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING, INT, DOUBLE = "string", "int", "double"

# The 85 fields of one ad-log line, in file order, with their stored types.
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", STRING), ("advertisersid", INT), ("adorderid", INT), ("adcreativeid", INT),
    ("adplatformproviderid", INT), ("sdkversion", STRING), ("adplatformkey", STRING),
    ("putinmodeltype", INT), ("requestmode", INT), ("adprice", DOUBLE), ("adppprice", DOUBLE),
    ("requestdate", STRING), ("ip", STRING), ("appid", STRING), ("appname", STRING),
    ("uuid", STRING), ("device", STRING), ("client", INT), ("osversion", STRING),
    ("density", STRING), ("pw", INT), ("ph", INT), ("longitude", STRING), ("lat", STRING),
    ("provincename", STRING), ("cityname", STRING), ("ispid", INT), ("ispname", STRING),
    ("networkmannerid", INT), ("networkmannername", STRING), ("iseffective", INT),
    ("isbilling", INT), ("adspacetype", INT), ("adspacetypename", STRING), ("devicetype", INT),
    ("processnode", INT), ("apptype", INT), ("district", STRING), ("paymode", INT),
    ("isbid", INT), ("bidprice", DOUBLE), ("winprice", DOUBLE), ("iswin", INT), ("cur", STRING),
    ("rate", DOUBLE), ("cnywinprice", DOUBLE), ("imei", STRING), ("mac", STRING),
    ("idfa", STRING), ("openudid", STRING), ("androidid", STRING), ("rtbprovince", STRING),
    ("rtbcity", STRING), ("rtbdistrict", STRING), ("rtbstreet", STRING), ("storeurl", STRING),
    ("realip", STRING), ("isqualityapp", INT), ("bidfloor", DOUBLE), ("aw", INT), ("ah", INT),
    ("imeimd5", STRING), ("macmd5", STRING), ("idfamd5", STRING), ("openudidmd5", STRING),
    ("androididmd5", STRING), ("imeisha1", STRING), ("macsha1", STRING), ("idfasha1", STRING),
    ("openudidsha1", STRING), ("androididsha1", STRING), ("uuidunknow", STRING),
    ("userid", STRING), ("iptype", INT), ("initbidprice", DOUBLE), ("adpayment", DOUBLE),
    ("agentrate", DOUBLE), ("lomarkrate", DOUBLE), ("adxrate", DOUBLE), ("title", STRING),
    ("keywords", STRING), ("tagid", STRING), ("callbackdate", STRING), ("channelid", STRING),
    ("mediatype", INT),
]

N_FIELDS = len(LOG_FIELDS)
LOG_COLUMNS = [name for name, _ in LOG_FIELDS]
NUMERIC_COLUMNS = [name for name, kind in LOG_FIELDS if kind != STRING]

_SPARK_TYPES = {STRING: T.StringType(), INT: T.IntegerType(), DOUBLE: T.DoubleType()}
LOG_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in LOG_FIELDS])

# Older layouts of the same log: position 22 was stored as `long` or `long1`,
# and one of them kept the screen size (`pw`, `ph`) as text.
LEGACY_COLUMN_NAMES = {"long": "longitude", "long1": "longitude"}

# Device identifiers in priority order with the prefix each gets in a user key.
# `androididsha1` shares `IMS:` with `imeisha1`; user keys keep that collision.
DEVICE_ID_PREFIXES: list[tuple[str, str]] = [
    ("imei", "IM:"), ("imeimd5", "IMD:"), ("imeisha1", "IMS:"),
    ("idfa", "ID:"), ("idfamd5", "IDM:"), ("idfasha1", "IDS:"),
    ("mac", "MAC:"), ("macmd5", "MACM:"), ("macsha1", "MACS:"),
    ("androidid", "AD:"), ("androididmd5", "ADM:"), ("androididsha1", "IMS:"),
    ("openudid", "OP:"), ("openudidmd5", "OPM:"), ("openudidsha1", "OPS:"),
]
DEVICE_ID_COLUMNS = [c for c, _ in DEVICE_ID_PREFIXES]

# Device tag codes: operating system by `client`, network by `networkmannername`,
# carrier by `ispname`; each list ends with the code for anything else.
# The Wi-Fi code really ends in a space, and matching is exact.
OS_CODES = [(1, "D00010001"), (2, "D00010002"), (3, "D00010003")]
OS_OTHER = "D00010004"
NETWORK_CODES = [("WIFI", "D00020001 "), ("4G", "D00020002"), ("3G", "D00020003"), ("2G", "D00020004")]
NETWORK_OTHER = "D00020005"
CARRIER_CODES = [("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003")]
CARRIER_OTHER = "D00030004"

# App name used when neither the event nor the dictionary names the app:
# "unclear" in reports, "unknown" in tags.
APP_NAME_UNCLEAR = "不明确"
APP_NAME_UNKNOWN = "未知"

# Service-area box around China, exclusive bounds.
LAT_RANGE = (3.0, 54.0)
LON_RANGE = (73.0, 136.0)

# Channels from this ID up are bidding platforms; only they count bids and money.
BIDDING_CHANNEL_MIN = 100000

# Base-32 alphabet of geohash cells.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
