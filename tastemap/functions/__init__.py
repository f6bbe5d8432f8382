"""Column expressions shared by the operators. All run inside the JVM."""

from tastemap.functions.parsing import strict_long, strip_one_cr
from tastemap.functions.hashing import split_bucket, split_label
