"""Column expressions for parsing usernames and page titles."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

_IP_ADDRESS = r"\A(?:\d{1,3}(?:\.\d{1,3}){3}|\p{XDigit}{1,4}(?::\p{XDigit}{1,4}){7})\z"


def is_anonymous(username: Column) -> Column:
    """Check whether the username is a full IPv4 or IPv6 address, indicating an anonymous editor."""
    return username.rlike(_IP_ADDRESS)


def title_prefix(title: Column) -> Column:
    """Return the text before the first colon (a possible namespace), or null without a colon."""
    return when(title.contains(":"), substring_index(title, ":", 1))
