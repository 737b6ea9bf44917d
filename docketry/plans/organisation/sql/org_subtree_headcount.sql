WITH RECURSIVE units AS (
    SELECT DISTINCT unid, parentdocunid FROM org_structure WHERE typeunit = '1' AND trim(unid, ' ') <> ''
), subtrees (top, member, hops) USING KEY (top, member) AS (
    SELECT DISTINCT unid, unid, 0 FROM units
    UNION ALL
    SELECT DISTINCT subtrees.top, units.unid, subtrees.hops + 1
    FROM subtrees JOIN units ON units.parentdocunid = subtrees.member
    ANTI JOIN recurring.subtrees AS known ON known.top = subtrees.top AND known.member = units.unid
)
SELECT top AS unid, count(DISTINCT member) - 1 AS subunits, max(hops) AS height,
       count(DISTINCT post.stfuid) AS headcount, count(back.unid) > 0 AS in_cycle
FROM subtrees
LEFT JOIN units AS back ON back.parentdocunid = member AND back.unid = top
LEFT JOIN org_structure AS post
    ON post.parentdocunid = member AND post.typeunit = '2' AND post.active = '1' AND trim(post.stfuid, ' ') <> ''
GROUP BY top
