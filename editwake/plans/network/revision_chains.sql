WITH RECURSIVE revisions AS (
    SELECT pageId, revisionId, max(old_revisionId) AS parent FROM table_edits GROUP BY ALL
), children AS (
    SELECT child.*
    FROM revisions AS child
    SEMI JOIN revisions AS older ON older.pageId = child.pageId AND older.revisionId = child.parent
    WHERE child.parent < child.revisionId
), chains AS (
    SELECT pageId, revisionId, revisionId AS root_revisionId, 0::BIGINT AS depth
    FROM revisions ANTI JOIN children USING (pageId, revisionId)
    UNION ALL
    SELECT children.pageId, children.revisionId, root_revisionId, depth + 1
    FROM chains JOIN children ON children.pageId = chains.pageId AND parent = chains.revisionId
)
SELECT *, count(*) OVER (PARTITION BY pageId, root_revisionId) AS chain_size FROM chains
