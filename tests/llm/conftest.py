import pytest

from tests.llm.support import make_edge_case_documents, read_stored_rows


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return read_stored_rows(sample_dir, "documents", "doc_id", "text")


@pytest.fixture(params=[make_edge_case_documents(), []], ids=["odd", "empty"])
def odd_rows(request):
    return request.param
