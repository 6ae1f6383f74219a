SELECT
    s.globalid AS globalid_x, s.CreationDate AS CreationDate_x, s.Creator AS Creator_x, strStream,
    f.globalid AS globalid_y, f.CreationDate AS CreationDate_y, f.Creator AS Creator_y,
    parentglobalid, strLiveSpecies
FROM surveys s JOIN live_fish f ON parentglobalid = s.globalid
