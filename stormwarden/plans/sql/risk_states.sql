SELECT unnest(['low', 'medium', 'high']) AS state, unnest([1, 2, 3]) AS position
