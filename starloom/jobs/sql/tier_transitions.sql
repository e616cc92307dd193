SELECT from_tier, to_tier, count(*) AS transitions, count(DISTINCT model_id) AS models
FROM (SELECT model_id, popularity_tier AS to_tier,
             lag(popularity_tier) OVER (PARTITION BY model_id ORDER BY ingested_at) AS from_tier
      FROM @tagged_observations)
WHERE from_tier IS NOT NULL AND from_tier <> to_tier
GROUP BY from_tier, to_tier
