-- The accepted spellings of times and numbers.
SELECT ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)? *' AS time_text,
       ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number_text,
       ' *[+-]?\d+ *' AS whole_text
