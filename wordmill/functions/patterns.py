"""The default segmentation rules, shared by every annotation job.

A sentence starts at a character that is not space, tab, CR or LF and runs lazily to the
first sentence mark followed by white space, to a line feed, or to the end of the text; it
is then trimmed of trailing space, tab, CR and LF. A token is a run of letters and digits,
optionally joined by one of ' . _ : @ - to further runs, or else any single character that
is neither a letter, a digit nor white space.
"""

# Sentence pattern; "\Z" is the end of the text.
SENTENCE_PATTERN = r"[^ \t\r\n][^\n]*?(?:[.!?][ \t\r\n]|\n|\Z)"

# Token pattern.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:['._:@-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]"

# Characters trimmed from the end of a sentence match.
SENTENCE_TRIM = " \t\r\n"
