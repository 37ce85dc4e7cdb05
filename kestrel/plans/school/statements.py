"""DuckDB SQL stating what the school queries return, used to test the Spark plans.

Each constant is a complete query over the raw tables registered as views
under their own names.  Where the Spark plans aggregate or normalise pairs,
these statements use row-level windows, self-joins and set operations.
"""

OUTCOME_CTES = """
WITH ev AS (SELECT DISTINCT * FROM reviews WHERE check_id IS NOT NULL),
flags AS (
    SELECT check_id,
           bool_or(state = 'Failure') AS failed,
           bool_or(stage = 'peer' AND state = 'Success') AS peer_success,
           bool_or(stage = 'auto' AND state = 'Success') AS auto_success,
           bool_or(stage = 'auto') AS has_auto
    FROM ev GROUP BY check_id
),
outcomes AS (
    SELECT c.check_id, c.peer, c.task, c.check_date,
           CASE WHEN coalesce(f.failed, false) THEN 'failed'
                WHEN coalesce(f.peer_success, false) THEN 'passed'
                ELSE 'open' END AS outcome,
           coalesce(f.has_auto, false) AS has_auto,
           coalesce(f.peer_success, false) AND coalesce(f.auto_success, false)
               AND NOT coalesce(f.failed, false) AS both_success
    FROM checks c LEFT JOIN flags f USING (check_id)
),
passed AS (SELECT * FROM outcomes WHERE outcome = 'passed'),
peer_reviews AS (
    SELECT r.*, c.peer AS reviewee, c.check_date
    FROM ev r JOIN checks c USING (check_id)
    WHERE r.stage = 'peer' AND r.reviewer IS NOT NULL
),
ledger AS (
    SELECT reviewer, reviewee, count(DISTINCT check_id) AS points, min(check_id) AS id
    FROM peer_reviews GROUP BY reviewer, reviewee
),
recommendations AS (
    SELECT DISTINCT id AS review_id, reviewee AS peer, reviewer AS recommended
    FROM peer_reviews WHERE state = 'Success'
),
net AS (
    SELECT a.reviewer AS peer1, a.reviewee AS peer2, a.points - coalesce(b.points, 0) AS points
    FROM ledger a LEFT JOIN ledger b ON b.reviewer = a.reviewee AND b.reviewee = a.reviewer
    WHERE a.reviewer <> a.reviewee AND (b.id IS NULL OR a.id < b.id)
),
best_xp AS (
    SELECT c.peer, c.task, max(x.amount) AS best
    FROM xp x JOIN checks c USING (check_id)
    WHERE x.amount IS NOT NULL
    GROUP BY c.peer, c.task
),
total_xp AS (SELECT peer, CAST(sum(best) AS BIGINT) AS xp FROM best_xp GROUP BY peer),
own_friends AS (
    SELECT DISTINCT peer, f AS friend FROM (SELECT peer, unnest(friends) AS f FROM peers)
    WHERE f IS NOT NULL AND f <> peer
),
friend_edges AS (
    SELECT peer, friend FROM own_friends
    UNION
    SELECT friend AS peer, peer AS friend FROM own_friends
),
friend_counts AS (
    SELECT p.peer, count(e.friend) AS friends
    FROM peers p LEFT JOIN friend_edges e ON e.peer = p.peer GROUP BY p.peer
),
balance AS (
    SELECT p.peer,
           CAST(coalesce((SELECT sum(points) FROM ledger l WHERE l.reviewer = p.peer), 0)
              - coalesce((SELECT sum(points) FROM ledger l WHERE l.reviewee = p.peer), 0)
                AS BIGINT) AS points_change
    FROM peers p
),
passed_tasks AS (SELECT peer, count(DISTINCT task) AS tasks FROM passed GROUP BY peer),
gate AS (
    SELECT DISTINCT * FROM attendance WHERE state IN (1, 2) AND time_s IS NOT NULL
),
gate_ordered AS (
    SELECT *, lead(state) OVER w AS next_state, lead(time_s) OVER w AS next_time_s
    FROM gate WINDOW w AS (PARTITION BY peer, day ORDER BY time_s, id)
),
on_site AS (
    SELECT peer, day,
           CAST(coalesce(sum(CASE WHEN state = 1 AND next_state = 2
                                  THEN next_time_s - time_s END), 0) AS BIGINT) AS seconds,
           count(*) FILTER (WHERE state = 1 AND next_state = 2) AS visits,
           count(*) FILTER (WHERE state = 1 AND (next_state IS NULL OR next_state <> 2))
               AS unclosed
    FROM gate_ordered GROUP BY peer, day
)
"""

CHECK_OUTCOMES_SQL = OUTCOME_CTES + """
SELECT check_id, peer, task, check_date, outcome, has_auto FROM outcomes
"""

DERIVE_LEDGER_SQL = OUTCOME_CTES + "SELECT reviewer, reviewee, points FROM ledger"

DERIVE_RECOMMENDATIONS_SQL = OUTCOME_CTES + "SELECT review_id, peer, recommended FROM recommendations"

NET_TRANSFERS_SQL = OUTCOME_CTES + "SELECT peer1, peer2, CAST(points AS BIGINT) AS points FROM net"

POINTS_BALANCE_SQL = OUTCOME_CTES + "SELECT peer, points_change FROM balance"

POINTS_BALANCE_FROM_NET_SQL = OUTCOME_CTES + """
SELECT p.peer,
       CAST(coalesce((SELECT sum(points) FROM net n WHERE n.peer1 = p.peer), 0)
          - coalesce((SELECT sum(points) FROM net n WHERE n.peer2 = p.peer), 0) AS BIGINT)
           AS points_change
FROM peers p
"""

PASSED_CHECKS_SQL = OUTCOME_CTES + """
SELECT DISTINCT p.check_id, p.peer, p.task, x.amount AS xp
FROM passed p JOIN xp x ON x.check_id = p.check_id
WHERE x.amount IS NOT NULL
"""

TOP_TASK_PER_DAY_SQL = """
SELECT day, task, checks FROM (
    SELECT check_date AS day, task, count(*) AS checks,
           max(count(*)) OVER (PARTITION BY check_date) AS top
    FROM checks GROUP BY check_date, task
) WHERE checks = top
"""

BLOCK_COMPLETERS_SQL = """
WITH block AS (SELECT DISTINCT task FROM tasks WHERE regexp_matches(task, 'ALGO')),
earned AS (
    SELECT c.peer, c.task, c.check_date, x.amount
    FROM xp x JOIN checks c ON c.check_id = x.check_id
    WHERE c.task IN (SELECT task FROM block)
)
SELECT peer, max(check_date) AS day FROM earned
GROUP BY peer
HAVING count(DISTINCT task) = (SELECT count(*) FROM block)
   AND count(*) FILTER (WHERE amount IS NULL) = 0
"""

RECOMMEND_REVIEWER_SQL = OUTCOME_CTES + """
, tally AS (
    SELECT f.peer, r.recommended, count(*) AS votes
    FROM own_friends f JOIN recommendations r ON r.peer = f.friend
    GROUP BY f.peer, r.recommended
),
top AS (
    SELECT peer, recommended FROM (
        SELECT *, row_number() OVER (PARTITION BY peer ORDER BY votes DESC, recommended) AS rn
        FROM tally
    ) WHERE rn = 1
)
SELECT p.peer, CASE WHEN t.recommended <> p.peer THEN t.recommended END AS recommended
FROM peers p LEFT JOIN top t ON t.peer = p.peer
"""

_PCT = "CASE WHEN {d} > 0 THEN ((200 * 100 * {n} + {d}) // (2 * {d})) / 100.0 END"

BLOCK_PARTICIPATION_SQL = """
WITH s AS (
    SELECT p.peer,
           coalesce(bool_or(regexp_matches(c.task, 'ALGO')), false) AS b1,
           coalesce(bool_or(regexp_matches(c.task, 'NET')), false) AS b2
    FROM peers p LEFT JOIN checks c ON c.peer = p.peer GROUP BY p.peer
),
a AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE b1) AS c1, count(*) FILTER (WHERE b2) AS c2,
           count(*) FILTER (WHERE b1 AND b2) AS cb,
           count(*) FILTER (WHERE NOT b1 AND NOT b2) AS cn
    FROM s
)
SELECT """ + ", ".join(_PCT.format(n=c, d="n") + " AS " + name for c, name in [
    ("c1", "started_block1"), ("c2", "started_block2"), ("cb", "started_both"),
    ("cn", "started_neither")]) + " FROM a"

_BIRTHDAY = OUTCOME_CTES + """
, bc AS (
    SELECT o.* FROM outcomes o JOIN peers p ON p.peer = o.peer
    WHERE month(o.check_date) = month(p.birthday) AND day(o.check_date) = day(p.birthday)
)
"""

BIRTHDAY_OUTCOMES_SQL = _BIRTHDAY + """
, a AS (SELECT count(*) AS n, count(*) FILTER (WHERE both_success) AS s,
               count(*) FILTER (WHERE outcome = 'failed') AS f FROM bc)
SELECT """ + _PCT.format(n="s", d="n") + " AS success_pct, " + _PCT.format(n="f", d="n") + \
    " AS failure_pct FROM a"

BIRTHDAY_OUTCOMES_BY_PEER_SQL = _BIRTHDAY + """
, pp AS (SELECT peer, bool_or(both_success) AS ok, bool_or(outcome = 'failed') AS bad
         FROM bc GROUP BY peer),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE ok) AS s, count(*) FILTER (WHERE bad) AS f
      FROM pp)
SELECT """ + _PCT.format(n="s", d="n") + " AS success_pct, " + _PCT.format(n="f", d="n") + \
    " AS failure_pct FROM a"

DID_TWO_NOT_THIRD_SQL = """
SELECT peer FROM checks WHERE task = 'CORE3_Pointers'
INTERSECT
SELECT peer FROM checks WHERE task = 'ALGO1_Sorting'
EXCEPT
SELECT peer FROM checks WHERE task = 'CORE4_Files'
"""

PASSED_TWO_NOT_THIRD_SQL = OUTCOME_CTES + """
(SELECT peer FROM passed WHERE task = 'CORE3_Pointers'
 INTERSECT
 SELECT peer FROM passed WHERE task = 'ALGO1_Sorting')
EXCEPT
SELECT peer FROM passed WHERE task = 'CORE4_Files'
"""

TASK_DEPTH_SQL = """
WITH RECURSIVE walk(task, prev_count) AS (
    SELECT task, 0 FROM tasks WHERE parent_task IS NULL
    UNION ALL
    SELECT t.task, w.prev_count + 1 FROM tasks t JOIN walk w ON t.parent_task = w.task
)
SELECT task, CAST(prev_count AS INTEGER) AS prev_count FROM walk
"""

TASK_PREREQUISITES_SQL = """
WITH RECURSIVE reach(task) AS (
    SELECT task FROM tasks WHERE parent_task IS NULL
    UNION ALL
    SELECT t.task FROM tasks t JOIN reach r ON t.parent_task = r.task
),
up(task, prerequisite, distance) AS (
    SELECT t.task, t.parent_task, 1 FROM tasks t
    WHERE t.parent_task IS NOT NULL AND t.task IN (SELECT task FROM reach)
    UNION ALL
    SELECT u.task, t.parent_task, u.distance + 1
    FROM up u JOIN tasks t ON t.task = u.prerequisite
    WHERE t.parent_task IS NOT NULL
)
SELECT task, prerequisite, CAST(distance AS INTEGER) AS distance FROM up
"""

LUCKY_DAYS_SQL = OUTCOME_CTES + """
, starts AS (
    SELECT check_id, min(time_s) AS start_s FROM ev
    WHERE stage = 'peer' AND state = 'Start' GROUP BY check_id
),
fin AS (
    SELECT o.check_date AS day, o.check_id, s.start_s, o.outcome = 'passed' AS ok,
           row_number() OVER (PARTITION BY o.check_date
                              ORDER BY s.start_s ASC NULLS LAST, o.check_id) AS pos
    FROM outcomes o JOIN starts s USING (check_id)
    WHERE o.outcome IN ('passed', 'failed')
),
runs AS (
    SELECT day, pos - row_number() OVER (PARTITION BY day ORDER BY pos) AS grp
    FROM fin WHERE ok
)
SELECT day, CAST(max(len) AS INTEGER) AS longest_run FROM (
    SELECT day, grp, count(*) AS len FROM runs GROUP BY day, grp
) GROUP BY day HAVING max(len) >= 1
"""

TOP_XP_PEER_SQL = OUTCOME_CTES + """
SELECT peer, xp FROM total_xp ORDER BY xp DESC, peer LIMIT 1
"""

TOTAL_XP_SQL = OUTCOME_CTES + "SELECT peer, xp FROM total_xp"

CHECK_SUCCESS_RATE_SQL = OUTCOME_CTES + """
, a AS (SELECT count(*) FILTER (WHERE outcome = 'passed') AS p,
               count(*) FILTER (WHERE outcome = 'failed') AS f FROM outcomes)
SELECT """ + _PCT.format(n="p", d="(p + f)") + " AS success_pct, " + \
    _PCT.format(n="f", d="(p + f)") + " AS failure_pct FROM a"

LAST_REVIEW_DURATION_SQL = OUTCOME_CTES + """
, st AS (
    SELECT check_id, min(time_s) AS start_s FROM ev
    WHERE stage = 'peer' AND state = 'Start' AND time_s IS NOT NULL GROUP BY check_id
),
vd AS (
    SELECT check_id, time_s AS verdict_s FROM (
        SELECT check_id, time_s, row_number() OVER (PARTITION BY check_id ORDER BY id) AS rn
        FROM ev WHERE stage = 'peer' AND state IN ('Success', 'Failure') AND time_s IS NOT NULL
    ) WHERE rn = 1
)
SELECT st.check_id,
       CAST(CASE WHEN vd.verdict_s - st.start_s < 0 THEN vd.verdict_s - st.start_s + 86400
                 ELSE vd.verdict_s - st.start_s END AS INTEGER) AS seconds
FROM st JOIN vd USING (check_id) JOIN checks c USING (check_id)
ORDER BY c.check_date DESC, st.start_s DESC, st.check_id DESC LIMIT 1
"""

MOST_FRIENDS_SQL = OUTCOME_CTES + """
SELECT peer, friends FROM friend_counts ORDER BY friends DESC, peer LIMIT 10
"""

MOST_TASKS_DONE_SQL = OUTCOME_CTES + """
SELECT peer, tasks FROM passed_tasks ORDER BY tasks DESC, peer LIMIT 1
"""

PEER_PROGRESS_SQL = OUTCOME_CTES + """
SELECT p.peer, coalesce(pt.tasks, 0) AS passed_tasks, coalesce(tx.xp, 0) AS xp,
       b.points_change, fc.friends,
       (SELECT max(check_date) FROM checks c WHERE c.peer = p.peer) AS last_check
FROM peers p
LEFT JOIN passed_tasks pt ON pt.peer = p.peer
LEFT JOIN total_xp tx ON tx.peer = p.peer
JOIN balance b ON b.peer = p.peer
JOIN friend_counts fc ON fc.peer = p.peer
"""

AWARD_XP_SQL = OUTCOME_CTES + """
SELECT CAST(row_number() OVER (ORDER BY p.check_id)
            + (SELECT coalesce(max(id), 0) FROM xp) AS BIGINT) AS id,
       p.check_id, t.max_xp AS amount
FROM passed p JOIN tasks t ON t.task = p.task
WHERE t.max_xp IS NOT NULL
"""

GATE_XP_SQL = OUTCOME_CTES + """
SELECT x.id, x.check_id, x.amount, r.reason = 'ok' AS accepted, r.reason
FROM xp x
LEFT JOIN outcomes o ON o.check_id = x.check_id
LEFT JOIN tasks t ON t.task = o.task
CROSS JOIN LATERAL (SELECT CASE
    WHEN o.outcome IS NULL OR o.outcome <> 'passed' THEN 'check_not_passed'
    WHEN x.amount IS NULL THEN 'amount_null'
    WHEN x.amount < 0 THEN 'negative'
    WHEN t.max_xp IS NOT NULL AND x.amount > t.max_xp THEN 'over_cap'
    ELSE 'ok' END AS reason) r
"""

APPLY_POINTS_SQL = OUTCOME_CTES + """
, stored AS (
    SELECT reviewer, reviewee, count(DISTINCT check_id) AS points
    FROM peer_reviews WHERE check_date < DATE '2023-01-01' GROUP BY reviewer, reviewee
),
batch AS (
    SELECT reviewer, reviewee, count(DISTINCT id) AS n
    FROM peer_reviews WHERE check_date >= DATE '2023-01-01' AND state = 'Start'
    GROUP BY reviewer, reviewee
)
SELECT coalesce(s.reviewer, b.reviewer) AS reviewer, coalesce(s.reviewee, b.reviewee) AS reviewee,
       CAST(coalesce(s.points, 0) + coalesce(b.n, 0) AS BIGINT) AS points
FROM stored s FULL OUTER JOIN batch b ON s.reviewer = b.reviewer AND s.reviewee = b.reviewee
"""

DAILY_ON_SITE_SQL = OUTCOME_CTES + "SELECT peer, day, seconds, visits, unclosed FROM on_site"

STAYED_ALL_DAY_SQL = OUTCOME_CTES + """
SELECT peer FROM gate WHERE day = DATE '2021-11-28'
GROUP BY peer HAVING count(*) FILTER (WHERE state = 1) = 1 AND count(*) FILTER (WHERE state = 2) >= 1
"""

EARLY_ARRIVERS_SQL = OUTCOME_CTES + """
SELECT peer, count(*) AS entries FROM gate WHERE state = 1 AND time_s < 75600
GROUP BY peer HAVING count(*) >= 2
"""

FREQUENT_LEAVERS_SQL = OUTCOME_CTES + """
SELECT peer, count(*) AS exits FROM gate
WHERE state = 2 AND day BETWEEN DATE '2024-01-01' - INTERVAL 550 DAY AND DATE '2024-01-01'
GROUP BY peer HAVING count(*) > 1
"""

EARLY_ENTRY_SHARE_SQL = OUTCOME_CTES + """
, e AS (
    SELECT strftime(p.birthday, '%B') AS month, g.time_s
    FROM gate g JOIN peers p ON p.peer = g.peer WHERE g.state = 1
),
a AS (SELECT month, count(*) AS entries, count(*) FILTER (WHERE time_s < 43200) AS early
      FROM e GROUP BY month)
SELECT month, entries, """ + _PCT.format(n="early", d="entries") + " AS early_pct FROM a"

LONGEST_ON_SITE_SQL = OUTCOME_CTES + """
SELECT peer, seconds FROM on_site WHERE day = DATE '2023-12-31'
ORDER BY seconds DESC, peer LIMIT 1
"""

LAST_ARRIVAL_SQL = OUTCOME_CTES + """
SELECT peer, CAST(min(time_s) AS INTEGER) AS first_entry_s FROM gate
WHERE day = DATE '2023-12-31' AND state = 1
GROUP BY peer ORDER BY first_entry_s DESC, peer LIMIT 1
"""

LONG_BREAKS_SQL = OUTCOME_CTES + """
SELECT peer, CAST(max(next_time_s - time_s) AS INTEGER) AS longest_break_s
FROM gate_ordered
WHERE day = DATE '2023-12-31' AND state = 2 AND next_state = 1
GROUP BY peer HAVING max(next_time_s - time_s) > 3600
"""

POINTS_STREAM_SQL = OUTCOME_CTES + """
SELECT reviewer, reviewee, count(DISTINCT id) AS points
FROM peer_reviews WHERE state = 'Start' GROUP BY reviewer, reviewee
"""

XP_GATE_STREAM_SQL = GATE_XP_SQL
CHECK_OUTCOME_STREAM_SQL = CHECK_OUTCOMES_SQL
ON_SITE_STREAM_SQL = DAILY_ON_SITE_SQL

CAMPUS_PEAK_SQL = OUTCOME_CTES + """
, stays AS (
    SELECT day, peer, time_s AS arrival, next_time_s AS leaving FROM gate_ordered
    WHERE state = 1 AND next_state = 2 AND next_time_s > time_s
),
present AS (
    SELECT a.day, a.arrival AS at_s, count(*) AS n
    FROM (SELECT DISTINCT day, arrival FROM stays) a
    JOIN stays s ON s.day = a.day AND s.arrival <= a.arrival AND s.leaving > a.arrival
    GROUP BY a.day, a.arrival
)
SELECT day, max(n) AS peak, CAST(arg_min(at_s, (-n, at_s)) AS INTEGER) AS at_s FROM present GROUP BY day
"""

TASK_FUNNEL_SQL = OUTCOME_CTES + """
, firsts AS (
    SELECT task, peer, arg_min(check_id, (check_date, check_id)) AS first_id, min(check_date) AS first_date,
           min((check_date, check_id)) FILTER (WHERE outcome = 'passed') AS pass
    FROM outcomes GROUP BY task, peer
),
tries AS (
    SELECT f.task, f.peer, count(*) AS tries FROM firsts f
    JOIN outcomes o ON o.task = f.task AND o.peer = f.peer AND (o.check_date, o.check_id) <= f.pass
    GROUP BY f.task, f.peer
)
SELECT t.task, (SELECT count(*) FROM checks c WHERE c.task = t.task) AS attempts,
       count(f.peer) AS tried, count(f.pass) AS passed,
       CASE WHEN count(f.peer) > 0 THEN
           ((200 * 100 * count(*) FILTER (WHERE f.pass IS NOT NULL AND n.tries = 1) + count(f.peer)) // (2 * count(f.peer))) / 100.0
       END AS first_try_pct,
       avg(n.tries) AS mean_tries, avg(date_diff('day', f.first_date, f.pass[1])) AS mean_days
FROM tasks t LEFT JOIN firsts f ON f.task = t.task LEFT JOIN tries n ON n.task = f.task AND n.peer = f.peer
GROUP BY t.task
"""

LEDGER_SNAPSHOT_HISTORY_SQL = OUTCOME_CTES + """
, starts AS (
    SELECT DISTINCT id, reviewer, reviewee, date_trunc('month', check_date) AS batch
    FROM peer_reviews WHERE state = 'Start'
),
batches AS (SELECT DISTINCT reviewer, reviewee, batch FROM starts)
SELECT b.reviewer, b.reviewee, b.batch,
       count(*) FILTER (WHERE s.batch = b.batch) AS added,
       count(*) FILTER (WHERE s.batch <= b.batch) AS points,
       min(s.batch) FILTER (WHERE s.batch > b.batch) AS valid_until
FROM batches b JOIN starts s USING (reviewer, reviewee)
GROUP BY b.reviewer, b.reviewee, b.batch
"""

OVERTURNED_REVIEWS_SQL = """
WITH approved AS (
    SELECT DISTINCT check_id, reviewer FROM reviews WHERE stage = 'peer' AND state = 'Success' AND reviewer IS NOT NULL
),
tested AS (
    SELECT c.check_id, c.task,
           EXISTS (FROM reviews r WHERE r.check_id = c.check_id AND r.stage = 'auto' AND r.state = 'Failure') AS overturned
    FROM (SELECT DISTINCT check_id, task FROM checks) c
    WHERE c.check_id IN (SELECT check_id FROM approved)
      AND EXISTS (FROM reviews r WHERE r.check_id = c.check_id AND r.stage = 'auto' AND r.state IN ('Success', 'Failure'))
),
shared AS (SELECT *, avg(overturned::INT) OVER (PARTITION BY task) AS share FROM tested)
SELECT reviewer, count(*) AS tested, count(*) FILTER (WHERE overturned) AS overturned, sum(share) AS expected
FROM approved JOIN shared USING (check_id) GROUP BY reviewer
"""

SCHOOL_ARCHIVE_LOAD_SQL = """
WITH dated AS (
    SELECT 'checks' AS table_name, check_id AS id, check_id, check_date FROM checks
    UNION SELECT 'reviews', r.id, r.check_id, c.check_date FROM reviews r JOIN checks c USING (check_id)
    UNION SELECT 'xp', x.id, x.check_id, c.check_date FROM xp x JOIN checks c USING (check_id)
),
numbered AS (
    SELECT a.table_name, a.id AS old_id, a.check_id AS old_check,
           row_number() OVER (PARTITION BY a.table_name ORDER BY a.id)
           + coalesce((SELECT max(s.id) FROM dated s WHERE s.table_name = a.table_name AND s.check_date >= DATE '2023-01-01'), 0) AS new_id
    FROM dated a WHERE a.check_date < DATE '2023-01-01'
)
SELECT n.table_name, n.old_id, n.new_id, c.new_id AS check_id
FROM numbered n JOIN numbered c ON c.table_name = 'checks' AND c.old_id = n.old_check
"""
