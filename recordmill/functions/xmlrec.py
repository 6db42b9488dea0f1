"""Parsing one XML record fragment (per-record helper).

The file is cut into records in Spark (see ``sources.xml``); this helper
parses one child-of-root element with the standard library and returns the
tag and text of every element with non-blank text, in document order.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELDS = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("value", T.StringType())]))
PARSED_SCHEMA = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("tag", T.StringType()),
    T.StructField("is_leaf", T.BooleanType()),
    T.StructField("fields", FIELDS),
])


def _parse(text: str) -> ET.Element:
    """The element tree of a fragment; tags lose their namespace prefix, which the root may have declared."""
    tree = ET.TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda tag, attributes: tree.start(tag.rpartition(":")[2], {})
    parser.EndElementHandler = lambda tag: tree.end(tag.rpartition(":")[2])
    parser.CharacterDataHandler = tree.data
    parser.Parse(text, True)
    return tree.close()


def parse_fragment(text: str | None):
    """(ok, tag, is_leaf, fields) of one element's XML text."""
    if text is None:
        return (False, None, None, None)
    try:
        elem = _parse(text)
    except expat.ExpatError:
        return (False, None, None, None)
    fields = [{"field": e.tag, "value": e.text.strip()} for e in elem.iter() if e.text and e.text.strip()]
    return (True, elem.tag, len(elem) == 0, fields)


@pandas_udf(PARSED_SCHEMA)
def _parse_fragment_udf(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([parse_fragment(t) for t in texts], columns=["ok", "tag", "is_leaf", "fields"])


def parse_xml_fragment(text: Column) -> Column:
    return _parse_fragment_udf(text)
