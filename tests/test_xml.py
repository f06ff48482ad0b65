"""XML records read with the declared schema."""

import os
import uuid

from helpers import network_of
from topicnet.plans import analysis as an
from topicnet.plans.citations import xml_network

# Made-up citation records: a single heading, no heading list, a heading that is
# major only through its qualifier, and two major topics (one with a trailing space).
XML = """<?xml version="1.0" encoding="UTF-8"?>
<MedlineCitationSet>
<MedlineCitation><PMID>1</PMID><MeshHeadingList><MeshHeading>
  <DescriptorName MajorTopicYN="Y">x</DescriptorName></MeshHeading></MeshHeadingList></MedlineCitation>
<MedlineCitation><PMID>2</PMID></MedlineCitation>
<MedlineCitation><PMID>3</PMID><MeshHeadingList><MeshHeading>
  <DescriptorName MajorTopicYN="N">q</DescriptorName>
  <QualifierName MajorTopicYN="Y">drug effects</QualifierName></MeshHeading></MeshHeadingList></MedlineCitation>
<MedlineCitation><PMID>4</PMID><MeshHeadingList>
  <MeshHeading><DescriptorName MajorTopicYN="Y">b </DescriptorName></MeshHeading>
  <MeshHeading><DescriptorName MajorTopicYN="y">c</DescriptorName></MeshHeading>
  <MeshHeading><DescriptorName MajorTopicYN="Y">a</DescriptorName></MeshHeading>
</MeshHeadingList></MedlineCitation>
</MedlineCitationSet>
"""


def test_network_from_xml_equals_the_network_of_its_lists(spark, tmp_path):
    with open(os.path.join(tmp_path, "citations.xml"), "w", encoding="utf-8") as f:
        f.write(XML)
    found = xml_network(spark, str(tmp_path), threshold=0)
    same = network_of(spark, [(1, ["x"]), (2, None), (3, None), (4, ["b ", "a"])], threshold=0)
    assert found.records() == same.records() == 4
    for table in (an.topic_frequency, an.topic_vertex_ids, an.chi_square_edges, an.significant_edges_named):
        assert sorted(table(found).collect()) == sorted(table(same).collect())
