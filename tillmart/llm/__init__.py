"""Text corpus preparation for language models. The rest of the library does not depend on it."""
