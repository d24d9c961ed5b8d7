"""Column expressions built from Spark's own functions, so they stay JVM-side."""

from tierflow.functions.coords import coordinate_class, lenient_float
from tierflow.functions.json_text import (
    array_length,
    is_json_array,
    object_elements,
    object_texts,
)
from tierflow.functions.keys import canonical_text, host_key, name_key, phone_key, strip_space
from tierflow.functions.naming import page_file_name

__all__ = [
    "array_length",
    "canonical_text",
    "coordinate_class",
    "host_key",
    "is_json_array",
    "lenient_float",
    "name_key",
    "object_elements",
    "page_file_name",
    "object_texts",
    "phone_key",
    "strip_space",
]
