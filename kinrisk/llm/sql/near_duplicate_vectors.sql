-- Classes of equally labelled vectors at cosine 0.98, from all pairs.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: coalesce(x, 0)::DOUBLE) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links ON one = target
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(target) AS component_id, min(target) = vec_id AS kept
FROM reached GROUP BY vec_id
