SELECT unnest(['red', 'orange', 'yellow', 'none']) AS level, unnest([1, 2, 3, 4]) AS position
