-- Each entry's requests are folded in order into [time of the last fetch, misses, bytes].
-- uses: stored_requests
WITH entries AS (
    SELECT layout, scope, list([epoch_ms(request_time), 0, known_bytes] ORDER BY request_time, total_bytes DESC NULLS LAST) AS lookups
    FROM stored_requests, (VALUES ('edge'), ('shared')) AS scopes(scope)
    WHERE request_time IS NOT NULL AND is_success AND edge IS NOT NULL AND request_path NOT IN ('', '-')
    GROUP BY layout, scope, if(scope = 'edge', edge, ''), request_path
), folded AS (
    SELECT *, list_reduce(list_prepend([-1e18, 0, 0], lookups), lambda state, lookup:
                  if(lookup[1] - state[1] < 1000 * lifetime_s, state, [lookup[1], state[2] + 1, state[3] + lookup[3]])) AS outcome
    FROM entries, (VALUES (10), (60), (3600), (86400)) AS lifetimes(lifetime_s)
)
SELECT layout, scope, lifetime_s, sum(len(lookups))::BIGINT AS requests, sum(outcome[2])::BIGINT AS misses,
       1 - misses / requests AS hit_rate, sum(outcome[3]) AS origin_bytes
FROM folded
GROUP BY layout, scope, lifetime_s
