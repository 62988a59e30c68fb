-- The posts with at least one in 10,000 of all votes.
SELECT post_id, count(*) AS estimated_votes
FROM votes
GROUP BY post_id
QUALIFY estimated_votes * 10000 >= sum(estimated_votes) OVER ()
