"""Small hand-made inputs with results worked out by hand from the scoring rules.

All records are made up for the tests.
"""

from __future__ import annotations

# Seven catalog records: the ordinary case; maxima and two omics types; minima, an empty
# type list and a reused accession; NaN scores and missing counts; malformed counts;
# multi-valued counts and an unlisted type; no sub-documents at all.
CATALOG_JSONL = """\
{"_id":"a1","accession":"REC1","database":"db1","additional":{"omics_type":["Proteomics"],"species":["human","mouse"],"tissue":["liver"],"search_domains":["uniprot~3","uniprot~4","kegg.compound~2"],"citation_count":["10"],"reanalysis_count":["2"],"view_count":["110"],"download_count":["50"],"search_count":["25"],"normalized_connections":["0.9"]},"crossReferences":{"ensembl":["E1"],"uniprot":["U1","U2"]},"scores":{"citationCount":10,"reanalysisCount":2,"viewCount":110,"downloadCount":50,"searchCount":25}}
{"_id":"a2","accession":"REC2","database":"db1","additional":{"omics_type":["Genomics","Proteomics"],"search_domains":["go~1~x","go~bad","ensembl","other~5"],"citation_count":["20"],"reanalysis_count":["4"],"view_count":["210"],"download_count":["200"],"search_count":["100"]},"scores":{"citationCount":20,"reanalysisCount":4,"viewCount":210,"downloadCount":200,"searchCount":NaN}}
{"_id":"a3","accession":"REC1","database":"db2","additional":{"omics_type":[],"citation_count":["0"],"reanalysis_count":["0"],"view_count":["10"],"download_count":["20"],"search_count":["5"],"normalized_connections":["0.7"]},"scores":{"citationCount":0,"reanalysisCount":0,"viewCount":10,"downloadCount":20,"searchCount":5}}
{"_id":"a4","accession":"REC3","database":"db1","additional":{"reanalysis_count":[],"search_count":["0"]},"scores":{"citationCount":NaN,"reanalysisCount":NaN,"viewCount":NaN,"downloadCount":NaN,"searchCount":NaN}}
{"_id":"a5","accession":"REC4","database":"db1","additional":{"omics_type":["Proteomics"],"citation_count":["12.0"],"reanalysis_count":[" 3"],"view_count":["abc"],"download_count":["12.5"],"search_count":["250"]}}
{"_id":"a6","accession":"REC5","database":"db2","additional":{"omics_type":["Lipidomics"],"citation_count":["5","15"],"reanalysis_count":["1"],"view_count":["410","60"],"download_count":["0.1"],"search_count":["1"]},"scores":{"citationCount":5,"reanalysisCount":1,"viewCount":60,"downloadCount":100,"searchCount":1}}
{"_id":"a7","accession":"REC6","database":"db2"}
"""

# Later Proteomics line wins.
DENOMINATORS_CSV = """\
OmicsType,denominator
Proteomics,50
Genomics,400
Unknown,10
Proteomics,100
"""

# Tab-separated delivery; columns are picked by name. REC3's score cell is empty.
CONNECTIVITY_TSV = (
    "accession\tajs_connectivity_score\tdatabase\n"
    "REC1\t1.0\tdb1\n"
    "REC1\t2.5\tdb1\n"
    "REC2\t7.5\tdb1\n"
    "REC3\t\tdb1\n"
    "REC6\t5.0\tdb2\n"
    "REC9\t4.0\tdb1\n"
)

BOUNDS = {
    "minCitationCount": 0.0, "maxCitationCount": 20.0,
    "minReanalysisCount": 0.0, "maxReanalysisCount": 4.0,
    "minViewCount": 10.0, "maxViewCount": 210.0,
    "minDownloadCount": 20.0, "maxDownloadCount": 200.0,
    "minSearchCount": 1.0, "maxSearchCount": 25.0,
}

# accession, database, citation, reanalysis, view, download, connections
IMPACT_SCORES = [
    ("REC1", "db1", 0.5, 0.5, 0.5, 0.25, 0.25),
    ("REC2", "db1", 1.0, 1.0, 1.0, 1.0, 0.25),
    ("REC1", "db2", 0.0, 0.0, 0.0, 0.1, 0.5),
    ("REC3", "db1", 0.0, 0.0, -0.05, 0.0, 1.0),
    ("REC4", "db1", 0.0, 0.0, -0.05, 0.0625, 1.0),
    ("REC5", "db2", 0.25, 0.25, 2.0, 0.0005, 1.0),
    ("REC5", "db2", 0.75, 0.25, 2.0, 0.0005, 1.0),
    ("REC5", "db2", 0.25, 0.25, 0.25, 0.0005, 1.0),
    ("REC5", "db2", 0.75, 0.25, 0.25, 0.0005, 1.0),
    ("REC6", "db2", 0.0, 0.0, -0.05, 0.0, 0.0),
]

# normalized_connections after the import, by (accession, database).
IMPORTED = {
    ("REC1", "db1"): 0.5,
    ("REC2", "db1"): 1.5,
    ("REC1", "db2"): 0.7,
    ("REC3", "db1"): 0.0,
    ("REC4", "db1"): None,
    ("REC5", "db2"): None,
    ("REC6", "db2"): 1.0,
}
